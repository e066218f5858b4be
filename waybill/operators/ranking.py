"""Ranking helpers.

``row_number`` over ``Window.partitionBy(key)`` sorts each key's rows in one
task, so a key holding a large share of the rows becomes one straggler.
``spread_row_number`` computes the same numbers with a range-partitioned sort
(a hot key is split across many tasks by its order columns), per-partition
offsets and a per-(partition, key) start position -- no single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spread_row_number(df: DataFrame, keys: list[str], order: list[str], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """1-based position of each row inside its ``keys`` group by ``order``
    (ties broken by the sort itself; give a unique order for stable output).

    The range-partitioned, sorted rows are checkpointed to the shared folder
    once: range bounds come from a sample, so every later use must read the
    same materialised partitions rather than re-run the exchange. A row's
    group start is joined on (partition, key) -- at most one row per key and
    partition -- so a hot key stays spread over its partitions in that join
    as well."""
    from waybill.operators.dims import checked_broadcast
    from waybill.session import cut_lineage
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = cut_lineage(
        df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
        .select("*", F.spark_partition_id().alias("_pid"),
                F.monotonically_increasing_id().alias("_mid")))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per shuffle partition: a bounded table, broadcast.
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n"))
                           .alias("_off"))
    positioned = (sorted_df.join(F.broadcast(offsets), "_pid")
                  .withColumn("_pos", F.col("_off") + local))
    renamed = [f"_k{i}" for i in range(len(keys))]
    per_part = positioned.groupBy("_pid", *keys).agg(F.min("_pos").alias("_pmin"))
    key_start = per_part.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(
        F.min("_pmin").alias("_start"))
    starts = (per_part.join(key_start, [F.col(k).eqNullSafe(F.col(r))
                                        for k, r in zip(keys, renamed)])
              .select(F.col("_pid").alias("_spid"), *renamed, "_start"))
    starts = checked_broadcast(starts)
    cond = [F.col("_pid") == F.col("_spid")] + [F.col(k).eqNullSafe(F.col(r))
                                                for k, r in zip(keys, renamed)]
    joined = positioned.join(starts, cond)
    return joined.select(*df.columns,
                         (F.col("_pos") - F.col("_start") + 1).cast("int").alias(name))
