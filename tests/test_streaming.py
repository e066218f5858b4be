"""Incremental refresh: streamed results equal the batch statement, across
restarts, any file order and replayed batches."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from table_compare import assert_same, duck
from waybill.sources.tables import read_table
from waybill.streaming import refresh as rf


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


def test_incremental_delivery_refresh_equals_batch(spark, sf01, con):
    assert_same(rf.run_incremental_delivery_refresh(spark, sf01), con,
                rf.INCREMENTAL_DELIVERY_REFRESH_SQL,
                ["due_date", "base_key", "total", "on_time", "sla"])


def test_retained_stream_diff_equals_batch(spark, sf01, con):
    assert_same(rf.run_retained_stream_diff(spark, sf01), con, rf.RETAINED_STREAM_DIFF_SQL,
                ["snapshot_day", "base_key", "parcels", "previous", "delta"])


def _split_exports(spark, sf01, folder, parts):
    d = read_table(spark, sf01, "deliveries")
    chunks = d.randomSplit([1.0] * parts, seed=3)
    order = list(range(parts))
    random.Random(5).shuffle(order)
    return d, [(f"{folder}/src/part{i}", chunks[i]) for i in order]


def test_restart_and_replay_do_not_double_count(spark, sf01, con):
    import glob
    folder = tempfile.mkdtemp(prefix="waybill-stream-")
    d, parts = _split_exports(spark, sf01, folder, 4)
    src = f"{folder}/src"
    os.makedirs(src)
    ck, table_path = f"{folder}/ck", f"{folder}/current"
    # First run sees half of the files, in shuffled order, one per batch.
    for path, chunk in parts[:2]:
        chunk.write.parquet(path)
    rf.refresh_daily_sla(spark, f"{src}/*", d.schema, ck, table_path, 1).awaitTermination()
    # The rest arrives later; the restart resumes from the checkpoint.
    for path, chunk in parts[2:]:
        chunk.write.parquet(path)
    rf.refresh_daily_sla(spark, f"{src}/*", d.schema, ck, table_path, 1).awaitTermination()
    # A third run with nothing new changes nothing.
    rf.refresh_daily_sla(spark, f"{src}/*", d.schema, ck, table_path, 1).awaitTermination()
    table = rf.daily_sla_table(spark, table_path)
    assert_same(table, con, rf.INCREMENTAL_DELIVERY_REFRESH_SQL)
    # Four batches ran, yet the table holds one row per key and one file per
    # month partition.
    stored = spark.read.parquet(table_path)
    assert stored.agg(F.max("batch_id")).first()[0] == 3
    assert stored.count() == stored.select("due_date", "base_key").distinct().count()
    months = stored.select("month").distinct().count()
    assert len(glob.glob(f"{table_path}/month=*/*.parquet")) == months
    # Replaying the last batch's write (same batch id, same running totals)
    # leaves the table unchanged.
    last = stored.where(F.col("batch_id") == 3).drop("batch_id").select(
        "due_date", "base_key", "total", "on_time")
    rf._merge_updates(table_path, ["due_date", "base_key"], "due_date")(last.cache(), 3)
    assert_same(rf.daily_sla_table(spark, table_path), con, rf.INCREMENTAL_DELIVERY_REFRESH_SQL)


def test_merge_keeps_untouched_keys_and_newest_values(spark, tmp_path):
    from waybill.streaming.refresh import _merge_updates, read_current

    def batch(rows):
        return spark.createDataFrame(rows, "d string, base_key string, total long, on_time long").select(
            F.col("d").cast("date").alias("due_date"), "base_key", "total", "on_time")

    table_path = str(tmp_path / "current")
    merge = _merge_updates(table_path, ["due_date", "base_key"], "due_date")
    previous = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    # Partition values read back as text must still merge.
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        merge(batch([("2024-05-01", "A", 3, 2), ("2024-05-02", "A", 4, 4),
                     ("2024-06-02", "B", 1, 1)]), 0)
        merge(batch([("2024-05-01", "A", 5, 3), ("2024-07-09", None, 2, 0)]), 1)
        merge(batch([("2024-05-01", "A", 5, 3), ("2024-07-09", None, 2, 0)]), 1)
        current = read_current(spark, table_path, ["due_date", "base_key"], ["total", "on_time"])
        got = sorted((tuple(r) for r in current.select(
            F.col("due_date").cast("string"), "base_key", "total", "on_time").collect()), key=str)
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", previous)
    assert got == sorted([("2024-05-01", "A", 5, 3), ("2024-05-02", "A", 4, 4),
                          ("2024-06-02", "B", 1, 1), ("2024-07-09", None, 2, 0)], key=str)


def test_single_file_sources_are_told_from_folders(spark, sf001, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "folder"))
    spark.range(3).write.parquet(str(tmp_path / "table.parquet"))
    assert not rf._is_single_file(spark, str(tmp_path / "folder"))
    assert not rf._is_single_file(spark, str(tmp_path / "table.parquet"))
    assert not rf._is_single_file(spark, str(tmp_path / "*"))
    assert rf._is_single_file(spark, os.path.join(sf001, "deliveries.parquet"))
