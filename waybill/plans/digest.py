"""Recipient digest: an outbox table of per-coordinator message pages.

Each coordinator receives its bases ranked worst-first by monthly on-time
rate, split into pages of ``page_size`` lines, with totals and money and
percent labels in Brazilian format. The digest is built from the per-base
monthly table (one row per base), so ranking and paging never touch facts;
a delivery service reads the outbox and sends each page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.dates import parse_date_text
from waybill.functions.formats import format_brl, format_int, format_pct
from waybill.functions.keys import base_key
from waybill.functions.money import parse_amount
from waybill.operators.dims import checked_broadcast, coordinator_by_key
from waybill.plans.sla import month_base_sla
from waybill.session import cut_lineage
from waybill.sources.tables import read_table


def recipient_digest(per_base: DataFrame, page_size: int = 28) -> DataFrame:
    """Pages per coordinator from ``per_base`` (coordinator, base_key, total,
    on_time, sla, amount)."""
    w = Window.partitionBy("coordinator").orderBy(F.col("sla").asc_nulls_last(),
                                                  F.col("base_key").asc_nulls_last())
    ranked = per_base.withColumn("rank", F.row_number().over(w))
    ranked = ranked.withColumn("page", ((F.col("rank") - 1) / page_size).cast("int") + 1)
    line = F.concat(F.col("rank").cast("string"), F.lit(". "),
                    F.coalesce("base_key", F.lit("SEM BASE")), F.lit(" - "),
                    F.coalesce(format_pct("sla"), F.lit("--")), F.lit(" ("), format_int("on_time"), F.lit(" de "),
                    format_int("total"), F.lit(")"),
                    F.when(F.col("amount").isNotNull(),
                           F.concat(F.lit(" - custo "), format_brl("amount"))).otherwise(F.lit("")))
    ranked = ranked.withColumn("line", line)
    totals = per_base.groupBy(F.col("coordinator").alias("_c")).agg(
        F.count(F.lit(1)).alias("bases"), F.sum("total").alias("total"),
        F.sum("on_time").alias("on_time"), F.sum("amount").alias("amount"))
    totals = totals.withColumn("pages", F.ceil(F.col("bases") / page_size).cast("int"))
    pages = ranked.groupBy("coordinator", "page").agg(
        F.sort_array(F.collect_list(F.struct("rank", "line"))).alias("_lines"))
    out = (pages.join(totals, F.col("coordinator").eqNullSafe(F.col("_c")), "inner")
           .select("coordinator", "page", "pages", "bases", "total", "on_time",
                   F.try_divide("on_time", "total").alias("sla"), "amount", "_lines"))
    header = F.concat(F.lit("SLA "), F.coalesce("coordinator", F.lit("SEM COORDENADOR")),
                      F.lit(": "), F.coalesce(format_pct("sla"), F.lit("--")),
                      F.lit(" ("), format_int("on_time"), F.lit(" de "), format_int("total"),
                      F.lit(") - pagina "), F.col("page").cast("string"), F.lit("/"),
                      F.col("pages").cast("string"))
    body = F.concat_ws("\n", header, F.array_join(F.transform("_lines", lambda x: x["line"]), "\n"))
    payload = F.to_json(F.struct(
        F.col("coordinator"), F.col("page"), F.col("pages"),
        format_pct("sla").alias("sla"),
        F.when(F.col("amount").isNotNull(), format_brl("amount")).alias("cost"),
        F.transform("_lines", lambda x: x["line"]).alias("lines")))
    return out.select("coordinator", "page", "pages", "bases", "total", "on_time", "sla", "amount",
                      body.alias("body"), payload.alias("payload"))


def run_recipient_digest(spark: SparkSession, data_dir: str, month: str = "2024-05",
                         page_size: int = 28) -> DataFrame:
    """Digest of the month's base SLA per coordinator, with each base's
    claim cost of the month. A claim belongs to the month it was registered
    in; where that date cannot be read, to the month in its file's name. Bases
    with claims but no deliveries in the month are listed last, without a rate."""
    deliveries = read_table(spark, data_dir, "deliveries")
    registry = read_table(spark, data_dir, "base_registry")
    claims = read_table(spark, data_dir, "claim_lines")
    in_name = F.regexp_replace(F.regexp_substr("source_file", F.lit("[0-9]{2}_[0-9]{4}")),
                               "([0-9]+)_([0-9]+)", "$2-$1")
    registered = F.date_format(parse_date_text("registered_text"), "yyyy-MM")
    cost = (claims.where(F.coalesce(registered, in_name) == month)
            .groupBy(base_key("base").alias("base_key"))
            .agg(F.sum(F.coalesce(parse_amount("amount_text"), F.lit(0).cast("decimal(18,2)")))
                 .cast("decimal(18,2)").alias("amount")))
    # One row per base, used for both lines and totals: checkpointed so the
    # month's deliveries and claims are scanned once.
    cost = cost.withColumnRenamed("base_key", "claim_base")
    bases = month_base_sla(deliveries, month).join(
        cost, F.col("base_key").eqNullSafe(F.col("claim_base")), "full").select(
        F.coalesce("base_key", "claim_base").alias("base_key"), F.coalesce("total", F.lit(0)).alias("total"),
        F.coalesce("on_time", F.lit(0)).alias("on_time"), "sla", "amount")
    per_base = cut_lineage(bases.join(checked_broadcast(coordinator_by_key(registry)), "base_key", "left"))
    return recipient_digest(per_base, page_size)
