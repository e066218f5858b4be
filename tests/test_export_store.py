"""Exports stored once, late, corrected and in any order."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from table_compare import assert_same, duck, rows_of_spark
from waybill.plans import late_exports
from waybill.plans.publishing import ingest_deliveries
from waybill.session import run_dir
from waybill.sinks import export_store
from waybill.sinks.export_store import distinct_by_month, store_exports, stored_rows, version_report
from waybill.sources.tables import read_table

MAY, JUNE = dt.date(2024, 5, 30), dt.date(2024, 6, 2)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_late_merge_equals_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(late_exports.run_late_export_merge(spark, data), duck(data), late_exports.LATE_EXPORT_MERGE_SQL)


def test_late_exports_in_any_order_and_repeated(spark, sf001):
    d = read_table(spark, sf001, "deliveries")
    by_name = F.crc32("source_file") % 2 == 0
    orders = [[d], [d, d], [d.where(by_name), d.where(~by_name), d.where(by_name)], [d.where(~by_name), d]]
    results = []
    for loads in orders:
        root = run_dir(spark, "test-late")
        for load in loads:
            result = late_exports.merge_late_exports(load, root)
        results.append(rows_of_spark(result))
        assert stored_rows(d.withColumn("version", F.lit(0).cast("long")), root).count() == d.distinct().count()
    assert all(r == results[0] for r in results)


def test_late_exports_take_one_read_of_the_deliveries(spark, sf001):
    d = read_table(spark, sf001, "deliveries")
    total, read = d.count(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    late_exports.merge_late_exports(d.mapInArrow(counted, d.schema), run_dir(spark, "test-late"))
    assert read.value == 3 * total  # two for the first load, whose bounds between tasks take a read


def test_late_exports_with_nulls_and_copies(spark):
    # Made-up rows: exports with a day, without one and without a name; copies; a row without due date.
    rows = [("x_2024-05-31.csv", MAY, "Y", 1), ("x_2024-05-31.csv", MAY, "Y", 1), ("x_2024-06-01.csv", MAY, None, 2),
            ("x.csv", JUNE, "y", 3), ("x.csv", JUNE, "y", 3), (None, JUNE, "N", 4), (None, None, "Y", 5)]
    d = spark.createDataFrame(rows, "source_file string, due_date date, on_time_flag string, file_row int")
    months = late_exports.merge_late_exports(d, run_dir(spark, "test-late")).orderBy("due_month").collect()
    assert [tuple(m)[1:] for m in months] == [(1, 1, 1, 2, 1.0, 0.5), (2, 0, 2, 2, None, 0.5)]


def test_only_the_newest_version_counts(spark):
    # Made-up exports: version 2 of "a" loses its May rows, version 2 of "b" all rows.
    rows = [("a", 1, MAY, 1), ("a", 1, MAY, 2), ("a", 1, JUNE, 3), ("b", 1, JUNE, 4), (None, 1, None, 5), ("a", 2, JUNE, 6)]
    df = spark.createDataFrame(rows, "source_file string, version long, due_date date, n int")
    loads = [(df.where("version = 1"), None),
             (df.where("version = 2"), spark.createDataFrame([("a", 2), ("b", 2)], "source_file string, version long"))]
    for order in itertools.permutations(loads):
        root = run_dir(spark, "test-versions")
        for own, versions in [*order, order[0]]:
            store_exports(own, root, versions)
        assert sorted(r.n for r in stored_rows(df, root).collect()) == [5, 6]
        report = {r.source_file: tuple(r)[1:] for r in version_report(spark, root).collect()}
        assert report == {"a": (2, 3, 1, 2, 1), "b": (2, 1, 0, 1, 0), None: (1, 1, 1, 0, 0)}


def test_a_corrected_export_leaves_nothing_behind(spark, sf001):
    d = read_table(spark, sf001, "deliveries").limit(9).withColumn("source_file", F.lit("x.csv")).withColumn(
        "file_row", F.monotonically_increasing_id().cast("int")).cache()
    first = d.withColumn("due_date", F.when(F.col("file_row") < 3, F.lit(MAY)).otherwise(F.lit(JUNE)))
    broken = first.where("file_row = 8").withColumn("shipment_id", F.lit(None).cast("string"))
    root = run_dir(spark, "test-ingest")
    assert ingest_deliveries(first.unionByName(broken), root, version=1).count() == 9
    assert ingest_deliveries(first.where("file_row >= 3"), root, version=2).count() == 6
    assert ingest_deliveries(first, root, version=1).count() == 6  # an old version, again
    assert ingest_deliveries(first.where("file_row >= 3"), root).count() == 6
    ledger = spark.read.parquet(f"{root}/ledger").collect()
    assert [(r.rows_read, r.copies_dropped, r.rows_rejected, r.rows_loaded) for r in ledger] == [(6, 0, 0, 6)]


def test_copies_go_and_months_gather_in_one_shuffle(spark, sf001):
    d = read_table(spark, sf001, "deliveries")
    once = distinct_by_month(d.unionByName(d))
    assert rows_of_spark(once) == rows_of_spark(d.distinct())
    root = run_dir(spark, "test-months")
    store_exports(once.withColumn("version", F.lit(1).cast("long")), root, by_month=True)
    assert once.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    stored = spark.read.parquet(f"{root}/rows")
    months, files = stored.select("due_month").distinct().count(), len(stored.inputFiles())
    assert months <= files < months + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_versions_are_recorded_without_reading_the_stored_rows_again(spark, monkeypatch):
    # Made-up exports: "b" and the nameless one have no row left.
    rows = spark.createDataFrame([("a", 1, MAY), ("a", 1, JUNE), ("a", 1, None)], "source_file string, version long, due_date date")
    versions = spark.createDataFrame([("a", 1), ("b", 1), (None, 1), ("b", 1)], "source_file string, version long")
    matched_with = []
    monkeypatch.setattr(export_store, "checked_broadcast", lambda small: matched_with.append(small.inputFiles()) or small)
    root = run_dir(spark, "test-record")
    store_exports(rows, root, versions)
    assert matched_with == [[]]
    recorded = export_store.loaded_versions(spark, root).drop("load").collect()
    assert {tuple(r) for r in recorded} == {
        ("a", 1, "2024-05", 1), ("a", 1, "2024-06", 1), ("a", 1, None, 1), ("b", 1, None, 0), (None, 1, None, 0)}
