"""Folders of CSV exports whose dialect and headers drift between files.

A single multi-file CSV read binds columns by position and silently swaps
reordered ones. Instead, the header line of every file is read on the
executors to find its delimiter and columns; files are grouped by that
dialect, each group is read by one ``spark.read.csv`` (PERMISSIVE, all
strings), its headers are resolved to the contract, and the groups are
unioned by name. Every row keeps its file name.

Exports come in UTF-8 and Latin-1, and the first accented letter may stand
anywhere in a file. Bytes are therefore read unchanged, and each value is
taken as UTF-8 where it is valid UTF-8, else as Latin-1.
"""

from __future__ import annotations

import csv
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Functions of this module run on the executors (inside Arrow-batched
# map functions); pickling them by value lets the workers run them without
# the package being importable there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEPARATORS = ";,\t|"
BLOCK_BYTES = 65536


def list_exports(spark: SparkSession, path: str, glob: str = "*", recursive: bool = True) -> DataFrame:
    """File listing (path, name, length, modified) without reading contents;
    lock files (``~$``) are left out."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", recursive).load(path)
             .select("path", "length", "modificationTime"))
    name = F.element_at(F.split("path", "/"), -1)
    return files.withColumn("name", name).where(~F.col("name").startswith("~$"))


def _first_line(stream) -> bytes:
    """The first line of an open file, however long."""
    head = b""
    while not head.count(b"\n") and (block := stream.read(BLOCK_BYTES)):
        head += block
    return (head.splitlines() or [b""])[0]


def _sniff(line: bytes) -> tuple[str, list[str]]:
    """Delimiter and column names of a header line."""
    try:
        text = line.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = line.decode("latin-1")
    try:
        sep = csv.Sniffer().sniff(text, delimiters=SEPARATORS).delimiter
    except csv.Error:
        sep = max(SEPARATORS, key=text.count)
    return sep, [h.strip() for h in next(csv.reader([text], delimiter=sep), [])]


def decoded(value) -> Column:
    """Text whose bytes were read as Latin-1: as UTF-8 where they are valid
    UTF-8, else as it is."""
    as_utf8 = F.encode(value, "ISO-8859-1").cast("string")
    return F.coalesce(F.try_validate_utf8(as_utf8), value)


def arrow_uri(path: str) -> str:
    """A Spark listing path as a URI pyarrow can open: Spark lists paths
    decoded (spaces and accents as they are), so the path part is
    percent-encoded, and Hadoop's ``s3a``/``s3n`` schemes become ``s3``."""
    from urllib.parse import quote
    scheme, sep, rest = path.partition(":")
    if not sep:
        return quote(path, safe="/")
    if scheme in ("s3a", "s3n"):
        scheme = "s3"
    return f"{scheme}:{quote(rest, safe='/@')}"


def sniff_dialects(files: DataFrame) -> DataFrame:
    """Per file: delimiter and header columns, read on the executors (only
    the first line of each file is read)."""

    def sniff(batches):
        import pandas as pd
        import pyarrow.fs as pafs
        for pdf in batches:
            out = []
            for p in pdf["path"]:
                fs, inner = pafs.FileSystem.from_uri(arrow_uri(p))
                with fs.open_input_stream(inner) as stream:
                    out.append((p, *_sniff(_first_line(stream))))
            yield pd.DataFrame(out, columns=["path", "sep", "header"])

    return files.select("path").mapInPandas(
        sniff, "path string, sep string, header array<string>")


def scan_csv_exports(spark: SparkSession, path: str, aliases: dict[str, list[str]],
                     required: list[str], glob: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """Read a folder of CSV exports into one all-string table with the
    contract columns plus ``source_file``; returns (rows, per-file report).

    The report has one row per file: delimiter, header, and status
    (``ok`` or ``missing_column``). Files missing a required column are left
    out of the rows and reported.
    """
    from waybill.plans.quality import resolve_headers
    aliases = {k: v for k, v in aliases.items() if k != "source_file"}
    files = list_exports(spark, path, glob)
    dialects = sniff_dialects(files)
    # One row per distinct dialect and header: bounded by the export layouts.
    groups = (dialects.groupBy("sep", "header")
              .agg(F.collect_list("path").alias("paths")).collect())
    parts, report = [], []
    for g in groups:
        # Named by position: headers may repeat.
        columns = ", ".join(f"_{i} string" for i in range(len(g["header"])))
        raw = (spark.read.option("header", True).option("sep", g["sep"])
               .option("encoding", "ISO-8859-1").option("mode", "PERMISSIVE")
               .schema(columns).csv(list(g["paths"])))
        raw = raw.select("*", F.col("_metadata.file_name")).toDF(*g["header"], "_file")
        try:
            conformed, _ = resolve_headers(raw, aliases, required, passthrough=("_file",))
        except ValueError:
            status = "missing_column"
        else:
            status = "ok"
            parts.append(conformed.select(*[decoded(F.col(c)).alias(c) for c in aliases],
                                          F.col("_file").alias("source_file")))
        report += [(p, g["sep"], list(g["header"]), status) for p in g["paths"]]
    report_df = spark.createDataFrame(
        report, "path string, sep string, header array<string>, status string")
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in aliases)), report_df
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    return rows, report_df


def newest_export(files: DataFrame, priority_terms=(), month: str | None = None) -> DataFrame:
    """The one export to read from a listing (``list_exports``): among files
    whose name carries the month (``YYYY-MM``: month and year both appear in
    the name, as ``MM_YYYY``, ``YYYY-MM``, ``MMYYYY`` and similar) when a
    month is given, the file whose name holds the earliest of
    ``priority_terms`` (case-insensitive; files with none rank last), then
    the newest modification time, then the greatest name. Empty when nothing
    matches. The choice is a top-1 over the listing, never over rows."""
    name = F.lower(F.col("name"))
    ranked = files
    if month:
        year, mon = month.split("-")[:2]
        ranked = ranked.where(
            name.rlike(f"(^|[^0-9]){mon}[-_. ]?{year}([^0-9]|$)")
            | name.rlike(f"(^|[^0-9]){year}[-_. ]?{mon}([^0-9]|$)"))
    rank = F.lit(len(priority_terms))
    for i, term in reversed(list(enumerate(priority_terms))):
        rank = F.when(name.contains(term.lower()), F.lit(i)).otherwise(rank)
    return (ranked.withColumn("priority", rank)
            .orderBy(F.col("priority").asc(), F.col("modificationTime").desc(),
                     F.col("name").desc())
            .limit(1))
