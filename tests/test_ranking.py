"""Skew-safe row numbering equals a plain window row number, also when one
key holds a third of the rows and range bounds come from a sample."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from waybill.operators.ranking import spread_row_number


def test_spread_row_number_equals_window_row_number(spark):
    n = 300_000
    df = spark.range(n, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit(7))
        .when(F.col("id") % 101 == 1, F.lit(None))
        .otherwise(F.col("id") % 997).alias("route_id"),
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("seq"),
        F.col("id").cast("string").alias("ref"))
    got = spread_row_number(df, ["route_id"], ["seq", "ref"], "stop_no", partitions=11)
    w = Window.partitionBy("route_id").orderBy("seq", "ref")
    want = df.withColumn("stop_no", F.row_number().over(w).cast("int"))
    assert got.count() == n
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
