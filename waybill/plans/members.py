"""Deliveries of franchise members, under the members' official names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.keys import base_key
from waybill.operators.dims import checked_broadcast
from waybill.session import run_dir
from waybill.sinks.writers import read_back, write_table
from waybill.sources.tables import read_table


def member_names(registry: DataFrame) -> DataFrame:
    """``name_key`` and the ``member`` it stands for, one row per name.

    A member is the base key of a franchised registry entry. Its aliases stand
    for it too, unless the registry lists a base of that very name; of several
    members with one alias the smallest has it."""
    named = registry.select(base_key("base_name").alias("name_key"), "is_franchise", "aliases")
    members = named.where("is_franchise")
    aliases = (members.select(F.col("name_key").alias("member"), F.explode("aliases").alias("alias"))
               .groupBy(base_key("alias").alias("name_key")).agg(F.min("member").alias("member"))
               .join(named, "name_key", "left_anti"))
    return (members.select("name_key", F.col("name_key").alias("member")).distinct()
            .unionByName(aliases).where(F.col("name_key").isNotNull()))


def member_deliveries(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """The members' delivery rows with ``member``, their official name."""
    return (deliveries.withColumn("name_key", base_key("base"))
            .join(checked_broadcast(member_names(registry)), "name_key").drop("name_key"))


def exports_without_members(deliveries: DataFrame, extract: DataFrame) -> DataFrame:
    """Export files that hold no delivery of any member."""
    return deliveries.select("source_file").distinct().join(
        extract.select("source_file").distinct(), "source_file", "left_anti")


def member_summary(extract: DataFrame) -> DataFrame:
    """Rows, base spellings, exports and span of due dates per member. Rows are
    first counted per spelling and export, so the distinct counts read few."""
    parts = extract.groupBy("member", "base", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("due_date").alias("first"), F.max("due_date").alias("last"))
    return parts.groupBy("member").agg(
        F.sum("n").alias("rows"), F.count_distinct("base").alias("spellings"),
        F.count_distinct("source_file").alias("exports"), F.min("first").alias("first_due"),
        F.max("last").alias("last_due"))


def run_member_base_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the members' deliveries, and the exports that hold none; return the
    summary per member."""
    deliveries, out = read_table(spark, data_dir, "deliveries"), run_dir(spark, "member-deliveries")
    extract = member_deliveries(deliveries, read_table(spark, data_dir, "base_registry"))
    written = read_back(extract, write_table(extract, f"{out}/deliveries"))
    write_table(exports_without_members(deliveries, written), f"{out}/exports_without_members")
    return member_summary(written)


def _member_base_extract_sql() -> str:
    from waybill.plans.sqlparts import bk
    return f"""
WITH r AS (SELECT {bk('base_name')} AS k, is_franchise, aliases FROM base_registry),
a AS (SELECT k AS member, unnest(aliases) AS alias FROM r WHERE is_franchise),
names AS (SELECT DISTINCT k AS name_key, k AS member FROM r WHERE is_franchise
          UNION ALL
          SELECT {bk('alias')}, min(member) FROM a WHERE {bk('alias')} NOT IN (SELECT k FROM r) GROUP BY 1)
SELECT member, count(*) AS rows, count(DISTINCT base) AS spellings, count(DISTINCT source_file) AS exports,
       min(due_date) AS first_due, max(due_date) AS last_due
FROM deliveries JOIN names ON {bk('base')} = name_key GROUP BY member
"""


#: What :func:`run_member_base_extract` returns, as SQL.
MEMBER_BASE_EXTRACT_SQL = _member_base_extract_sql()
