"""Shared steps: normal columns, intermediate tables, running sums over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.session import run_dir


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in shared storage and read it back.

    Later steps then start from files every executor can read, so losing an
    executor never repeats the work before this point. The schema is passed on
    reading, so an empty result reads back as an empty table.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let this session hand rows to Python at most ``rows`` at a time from now on.

    A worker holds a batch several times over, as Arrow data, as Python objects and
    as results, and gives little of that memory back to the system. With whole texts
    as rows, Spark's default of 10,000 is too many. A smaller setting stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:  # 0 and less mean no limit
        spark.conf.set(setting, rows)


def with_running_start(df: DataFrame, order: list[str], length: str, job: str) -> DataFrame:
    """Add ``start``: the sum of ``length`` over all rows that come earlier.

    Rows are range-partitioned and sorted by ``order`` (which must be unique),
    summed within each partition, and shifted by the totals of the partitions
    before. Only one total per partition is ever brought together.
    """
    import pandas as pd
    from pyspark import TaskContext

    def sums(batches):
        before, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            ends = batch[length].cumsum() + before
            yield batch.assign(part=pd.Series(part, batch.index, "int32"), start=ends - batch[length])
            before = int(ends.iloc[-1]) if len(ends) else before

    schema = T.StructType([*df.schema.fields, T.StructField("part", T.IntegerType()),
                           T.StructField("start", T.LongType())])
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    summed = materialise(ordered.mapInPandas(sums, schema), job)
    totals = summed.groupBy("part").agg(F.sum(length).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shift"))
    return (summed.join(F.broadcast(shifts), "part")  # one row per shuffle partition
            .withColumn("start", F.col("start") + F.col("shift")).drop("part", "shift"))


def documents_with_text(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Just ``doc_id``, ``text`` (null as empty) and the columns to ``keep``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"), *(keep or []))
