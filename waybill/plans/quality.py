"""Data-quality jobs: spelling variants, registry conflicts, schema drift,
column-domain fit, header resolution and load reconciliation."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.keys import base_key
from waybill.operators.conform import DELIVERY_COLUMNS
from waybill.plans import sqlparts as q
from waybill.sources.tables import read_table


# ---------------------------------------------------------------- names

def name_variants(deliveries: DataFrame, registry: DataFrame, examples: int = 6) -> DataFrame:
    """Base keys spelled more than one way across deliveries and registry,
    with the count of spellings and the first few in byte order."""
    raw = (deliveries.select(F.col("base").alias("raw"))
           .unionByName(registry.select(F.col("base_name").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct()
           .withColumn("base_key", base_key("raw")))
    return (raw.groupBy("base_key")
            .agg(F.count(F.lit(1)).alias("spellings"),
                 F.slice(F.sort_array(F.collect_list("raw")), 1, examples).alias("examples"))
            .where(F.col("spellings") >= 2))


def run_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_variants(read_table(spark, data_dir, "deliveries"),
                         read_table(spark, data_dir, "base_registry"))


NAME_VARIANTS_SQL = f"""
WITH r AS (SELECT DISTINCT raw FROM (SELECT base AS raw FROM deliveries UNION ALL
                                     SELECT base_name FROM base_registry) WHERE raw IS NOT NULL)
SELECT {q.bk('raw')} AS base_key, count(*) AS spellings, list_sort(list(raw))[1:6] AS examples
FROM r GROUP BY 1 HAVING count(*) >= 2
"""


def key_conflicts(registry: DataFrame) -> DataFrame:
    """Registry base keys listed under two or more states, one row per
    (key, state) with rows, distinct names and codes, and the state count."""
    r = registry.select(base_key("base_name").alias("base_key"),
                        F.upper(F.trim("state")).alias("state"), "base_name", "base_code")
    per_state = r.groupBy("base_key", "state").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("base_name").alias("names"),
        F.count_distinct("base_code").alias("codes"))
    states = per_state.groupBy("base_key").agg(F.count("state").alias("states"))
    return (per_state.join(states.where(F.col("states") >= 2), "base_key")
            .select("base_key", "state", "rows", "names", "codes", "states"))


def run_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_conflicts(read_table(spark, data_dir, "base_registry"))


KEY_CONFLICTS_SQL = f"""
WITH r AS (SELECT {q.bk('base_name')} AS base_key, upper(trim(state)) AS state, base_name, base_code FROM base_registry),
s AS (SELECT base_key, count(DISTINCT state) AS states FROM r GROUP BY 1 HAVING count(DISTINCT state) >= 2)
SELECT r.base_key, state, count(*) AS rows, count(DISTINCT base_name) AS names,
       count(DISTINCT base_code) AS codes, any_value(s.states) AS states
FROM r JOIN s ON r.base_key = s.base_key GROUP BY r.base_key, state
"""


# ---------------------------------------------------------------- schema drift

def schema_drift(headers: DataFrame, expected: list[str]) -> DataFrame:
    """Missing and extra columns per file. ``headers`` has one row per file:
    ``file`` and ``columns`` (array of column names as found)."""
    exp = F.array(*[F.lit(c) for c in expected])
    return headers.select(
        "file", F.array_sort(F.array_except(exp, F.col("columns"))).alias("missing"),
        F.array_sort(F.array_except(F.col("columns"), exp)).alias("extra")).withColumn(
        "ok", (F.size("missing") == 0) & (F.size("extra") == 0))


def populated_columns(df: DataFrame, file_col: str) -> DataFrame:
    """Per file, the columns holding at least one value: a column that is
    empty in a whole export is treated as absent from it."""
    cols = [c for c in df.columns if c != file_col]
    agg = df.groupBy(file_col).agg(*[F.count(c).alias(c) for c in cols])
    present = F.filter(F.array(*[F.when(F.col(c) > 0, F.lit(c)) for c in cols]),
                       lambda x: x.isNotNull())
    return agg.select(F.col(file_col).alias("file"), F.array_union(
        F.array(F.lit(file_col)), present).alias("columns"))


def run_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every delivery export against the declared delivery columns."""
    d = read_table(spark, data_dir, "deliveries")
    return schema_drift(populated_columns(d, "source_file"), DELIVERY_COLUMNS)


# ---------------------------------------------------------------- domain fit

# Brazilian state codes (UF).
STATES = ["AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
          "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO"]


def column_domain_pick(df: DataFrame, candidates: list[str], domain: list[str]) -> DataFrame:
    """Share of each candidate's non-null values (trimmed, upper-cased) that
    fall in ``domain``; the best fit is chosen, the first candidate on ties.
    One aggregate over the table for all candidates."""
    agg = df.agg(*[F.avg(F.when(F.col(c).isNotNull(),
                                F.upper(F.trim(F.col(c).cast("string"))).isin(*domain)
                                .cast("double"))).alias(f"f{i}")
                   for i, c in enumerate(candidates)])
    rows = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"),
                                        F.coalesce(F.col(f"f{i}"), F.lit(0.0)).alias("fit"))
                               for i, c in enumerate(candidates)]))
    scored = agg.select(rows.alias("x")).select("x.*")
    # One row per candidate column: a window over this tiny table is free.
    rank = F.row_number().over(Window.orderBy(F.col("fit").desc(), F.col("position").asc()))
    return scored.withColumn("chosen", rank == 1)


def run_column_domain_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which registry column holds the state code: state, regional or branch."""
    r = read_table(spark, data_dir, "base_registry")
    return column_domain_pick(r, ["regional", "branch", "state"], STATES)


# ---------------------------------------------------------------- headers

def normalize_header(name: str) -> str:
    """Header text for matching: no BOM, no-break and full-width characters
    folded, accents removed, spaces collapsed, lower case."""
    s = unicodedata.normalize("NFKC", name.replace("﻿", ""))
    s = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))
    return re.sub(r"\s+", " ", s).strip().lower()


# Export headers of the delivery report, Portuguese and English spellings.
DELIVERY_HEADER_ALIASES = {
    "shipment_id": ["Remessa", "Waybill"],
    "base": ["Base de entrega", "Base de Entrega 派件网点"],
    "regional": ["Regional de entrega", "Regional"],
    "driver": ["Entregador", "Motorista de entrega", "Responsável pela entrega"],
    "city": ["Cidade Destino", "Cidade"],
    "due_date": ["Data prevista de entrega", "Data prevista"],
    "delivered_at": ["Horário da entrega", "Tempo de entrega"],
    "on_time_flag": ["Entregue no prazo？", "Entregue no prazo?"],
    "shift": ["Turno de linha secundária", "Turno"],
    "product": ["Tipo de produto", "Produto"],
    "source_file": ["Arquivo"],
    "file_row": ["Linha"],
}


def resolve_headers(df: DataFrame, aliases: dict[str, list[str]], required: list[str],
                    substring: bool = False, duplicates: str = "first",
                    passthrough: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Map drifting export headers to contract names.

    Each contract column is matched by exact name, then normalised name, then
    normalised alias, then (opt-in) substring. Repeated headers keep the first
    match (``duplicates='first'``) or get ``__2``, ``__3`` suffixes. Missing
    optional columns become typed nulls; ``passthrough`` columns are kept as
    they are. Returns the conformed frame and a
    resolution report (contract column, source header, how it matched). This
    is metadata work on the schema only; rows stay on the executors.
    """
    spark = df.sparkSession
    cols = list(df.columns)
    norm = [normalize_header(c) for c in cols]
    chosen: dict[str, tuple[int, str]] = {}
    used: set[int] = set()
    for target, names in aliases.items():
        tries = [("exact", lambda i: cols[i] == target),
                 ("normalised", lambda i: norm[i] == normalize_header(target)),
                 ("alias", lambda i: norm[i] in {normalize_header(a) for a in names})]
        if substring:
            tries.append(("substring", lambda i: any(normalize_header(a) in norm[i] for a in names)))
        for how, test in tries:
            hits = [i for i in range(len(cols)) if i not in used and test(i)]
            if hits:
                chosen[target] = (hits[0], how)
                used.add(hits[0])
                break
    missing = [c for c in required if c not in chosen]
    if missing:
        raise ValueError(f"required columns not found: {missing}")
    # Rename by position so repeated or odd headers are unambiguous.
    positional = df.toDF(*[f"_c{i}" for i in range(len(cols))])
    out = [F.col(f"_c{chosen[t][0]}").alias(t) if t in chosen
           else F.lit(None).cast("string").alias(t) for t in aliases]
    out += [F.col(f"_c{cols.index(name)}").alias(name) for name in passthrough]
    if duplicates == "suffix":
        seen: dict[str, int] = {}
        for t, (i, _) in chosen.items():
            for j in range(len(cols)):
                if j != i and j not in used and norm[j] == norm[i]:
                    seen[t] = seen.get(t, 1) + 1
                    out.append(F.col(f"_c{j}").alias(f"{t}__{seen[t]}"))
    report = spark.createDataFrame(
        [(t, cols[chosen[t][0]] if t in chosen else None, chosen[t][1] if t in chosen else "default")
         for t in aliases], "column string, source_header string, matched_by string")
    return positional.select(*out), report


# ---------------------------------------------------------------- reconciliation

def slug(text: str) -> str:
    s = "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))
    return re.sub(r"[^a-z0-9]+", "_", s.lower()).strip("_")


def load_reconciliation(folders: DataFrame, tables: DataFrame,
                        expected_columns: DataFrame | None = None) -> DataFrame:
    """Audit export folders against loaded tables.

    ``folders``: ``folder`` and its expected ``table_name`` (``col_`` + slug).
    ``tables``: ``table_name``, ``rows`` and ``columns`` (array). Issues:
    folder without table, table without folder, empty table, and column
    mismatch against ``expected_columns`` (``table_name``, ``columns``; a
    table may have several, one for each header in its folder)."""
    f = folders.select("folder", "table_name")
    t = tables.select("table_name", "rows", "columns")
    missing = f.join(t, "table_name", "left_anti").select(
        F.lit("missing_table").alias("issue"), "folder", "table_name",
        F.lit(None).cast("string").alias("detail"))
    extra = t.join(f, "table_name", "left_anti").select(
        F.lit("table_without_folder").alias("issue"), F.lit(None).cast("string").alias("folder"),
        "table_name", F.lit(None).cast("string").alias("detail"))
    empty = t.where(F.col("rows") == 0).join(f, "table_name", "left").select(
        F.lit("empty_table").alias("issue"), "folder", "table_name",
        F.lit(None).cast("string").alias("detail"))
    out = missing.unionByName(extra).unionByName(empty)
    if expected_columns is not None:
        e = expected_columns.select("table_name", F.col("columns").alias("expected"))
        m = t.join(e, "table_name").select(
            "table_name", F.array_except("expected", "columns").alias("lacks"),
            F.array_except("columns", "expected").alias("adds")).distinct()
        mism = m.where((F.size("lacks") > 0) | (F.size("adds") > 0)).join(
            f, "table_name", "left").select(
            F.lit("column_mismatch").alias("issue"), "folder", "table_name",
            F.concat(F.lit("missing="), F.array_join("lacks", ","), F.lit(";extra="),
                     F.array_join("adds", ",")).alias("detail"))
        out = out.unionByName(mism)
    return out


def slug_column(c) -> F.Column:
    """``slug`` as a Spark expression: accents folded, lower case, every run
    of other characters as ``_``, no ``_`` at the ends."""
    from waybill.operators.cleaning import strip_accents
    x = F.regexp_replace(F.lower(strip_accents(c)), "[^a-z0-9]+", "_")
    return F.regexp_replace(x, "^_+|_+$", "")


def export_folders(spark: SparkSession, root: str, table_prefix: str = "col_",
                   glob: str = "*.csv") -> DataFrame:
    """One row per sub-folder of an export root: folder name, file count,
    the expected ``table_name`` (``table_prefix`` + slug of the folder) and
    the distinct slugged ``headers`` of its files.

    Every file's first line is read, on the executors; nothing else is."""
    from waybill.sources.exports import list_exports, sniff_dialects
    inner = re.escape(root.rstrip("/").split(":", 1)[-1]) + "/([^/]+)/"
    files = list_exports(spark, root, glob).withColumn(
        "folder", F.regexp_extract("path", inner, 1)).where(F.col("folder") != "")
    headers = sniff_dialects(files).select(
        "path", F.transform("header", slug_column).alias("columns"))
    return (files.join(headers, "path").groupBy("folder")
            .agg(F.count(F.lit(1)).alias("files"), F.collect_set("columns").alias("headers"))
            .select("folder", F.concat(F.lit(table_prefix), slug_column("folder"))
                    .alias("table_name"), "files", "headers"))


def loaded_tables(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Name, row count and slugged column names of each loaded table
    (``{name: parquet path}``). The loop runs over the catalogue, not the
    data: each count is a Spark job that mostly reads Parquet footers."""
    rows = []
    for name, path in sorted(tables.items()):
        df = spark.read.parquet(path)
        rows.append((name, df.count(), list(df.columns)))
    out = spark.createDataFrame(rows, "table_name string, rows long, columns array<string>")
    return out.withColumn("columns", F.transform("columns", slug_column))


def reconcile_loads(spark: SparkSession, export_root: str, tables: dict[str, str],
                    table_prefix: str = "col_") -> DataFrame:
    """Audit an export root against loaded tables: folders without a table,
    tables without a folder, empty tables, and tables whose columns differ
    from the header of any export in their folder, with the issue count."""
    folders = export_folders(spark, export_root, table_prefix)
    issues = load_reconciliation(folders, loaded_tables(spark, tables),
                                 folders.select("table_name", F.explode("headers").alias("columns")))
    return issues.withColumn("issues", F.count(F.lit(1)).over(Window.partitionBy()))
