"""Publishing, caching and ingest: reference SQL, reruns and cache reuse."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_compare import assert_same, duck
from waybill.plans import publishing as pb
from waybill.plans.sla import sla_summary
from waybill.sinks import writers
from waybill.sources.tables import read_table


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


def test_versioned_publish_manifest(spark, sf01, con):
    assert_same(pb.run_versioned_report_publish(spark, sf01), con,
                pb.VERSIONED_REPORT_PUBLISH_SQL, ["table_name", "run_date", "rows"])


def test_republish_replaces_run_and_expires_old_runs(spark, sf001):
    store = tempfile.mkdtemp(prefix="waybill-store-")
    t = {"sla_all": sla_summary(read_table(spark, sf001, "deliveries"))}
    first = pb.publish_report(t, store, "2024-06-20").collect()
    pb.publish_report(t, store, "2024-06-20")
    again = spark.read.parquet(f"{store}/sla_all").where(F.col("run_date") == "2024-06-20")
    assert again.count() == first[0]["rows"]
    manifest = pb.publish_report(t, store, "2024-07-01").collect()
    assert [str(r["run_date"]) for r in manifest] == ["2024-07-01"]
    live = pb.read_published(spark, store, "sla_all", "2024-07-01")
    assert {str(r[0]) for r in live.select("run_date").distinct().collect()} == {"2024-07-01"}


def test_closed_month_cache(spark, sf01, con):
    assert_same(pb.run_closed_month_sla_cache(spark, sf01), con, pb.CLOSED_MONTH_SLA_CACHE_SQL,
                ["base_key", "total", "on_time", "sla"])


def test_cache_reuse_and_force(spark, sf001):
    root = tempfile.mkdtemp(prefix="waybill-cache-")
    d = read_table(spark, sf001, "deliveries")
    a, reused_a = pb.cached_month_sla(d, "2024-05", root)
    b, reused_b = pb.cached_month_sla(d, "2024-05", root)
    c, reused_c = pb.cached_month_sla(d, "2024-05", root, force=True)
    assert (reused_a, reused_b, reused_c) == (False, True, False)
    def rows(df):
        return sorted(map(str, df.collect()))
    assert rows(a) == rows(b) == rows(c)
    # Other input files invalidate the entry: the month is built again.
    other = read_table(spark, os.path.join(os.path.dirname(sf001), "odd"), "deliveries")
    _, reused_other = pb.cached_month_sla(other, "2024-05", root)
    _, reused_again = pb.cached_month_sla(other, "2024-05", root)
    assert (reused_other, reused_again) == (False, True)


def test_delivery_export_ingest(spark, sf01, con):
    assert_same(pb.run_delivery_export_ingest(spark, sf01), con, pb.DELIVERY_EXPORT_INGEST_SQL,
                pb.INGEST_COLUMNS)


def test_ingest_quarantines_rows_and_files(spark):
    # Made-up export rows for the test: one copy, one row without an id,
    # and a file whose due dates are all missing.
    cols = ("shipment_id string, base string, regional string, driver string, city string, "
            "due_date date, delivered_at timestamp_ntz, on_time_flag string, shift string, "
            "product string, source_file string, file_row int")
    import datetime as dt
    d = dt.date(2024, 5, 2)
    rows = [("1", "B", None, None, None, d, None, "Y", None, None, "a.csv", 1),
            ("1", "B", None, None, None, d, None, "Y", None, None, "a.csv", 1),
            (None, "B", None, None, None, d, None, "Y", None, None, "a.csv", 2),
            ("2", "B", None, None, None, None, None, "N", None, None, "b.csv", 1)]
    out = tempfile.mkdtemp(prefix="waybill-ingest-")
    typed = pb.ingest_deliveries(spark.createDataFrame(rows, cols), out)
    assert typed.count() == 1
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{out}/rejects").collect())
    assert reasons == ["missing_column:due_date", "missing_shipment_id"]
    ledger = {r["source_file"]: r for r in spark.read.parquet(f"{out}/ledger").collect()}
    assert ledger["a.csv"]["rows_read"] == 3 and ledger["a.csv"]["copies_dropped"] == 1


def test_ingest_looks_for_rejects_only_where_files_hold_nulls(spark, sf001, monkeypatch):
    written = {}

    def write_table(df, path, **options):
        written[os.path.basename(path)] = df
        return writers.write_table(df, path, **options)

    monkeypatch.setattr(pb, "write_table", write_table)
    pb.ingest_deliveries(read_table(spark, sf001, "deliveries"), tempfile.mkdtemp(prefix="waybill-ingest-"))
    plan = written["rejects"]._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(IsNull(shipment_id),IsNull(due_date))]" in plan


def test_later_loads_add_and_repeated_loads_change_nothing(spark, sf001):
    d = read_table(spark, sf001, "deliveries").where(F.month("due_date") == 5)
    names = sorted(r[0] for r in d.select("source_file").distinct().collect())
    first, second = d.where(F.col("source_file") == names[0]), d.where(F.col("source_file") == names[1])
    out = tempfile.mkdtemp(prefix="waybill-ingest-")
    n1 = pb.ingest_deliveries(first, out).count()
    both = pb.ingest_deliveries(second, out).count()
    assert n1 > 0 and both == n1 + second.where("shipment_id is not null").distinct().count()
    assert pb.ingest_deliveries(first, out).count() == both
    ledger = spark.read.parquet(f"{out}/ledger")
    assert sorted(r["source_file"] for r in ledger.collect()) == names[:2]
    assert ledger.agg(F.sum("rows_loaded")).first()[0] == both


def test_closed_month_survives_other_months_files(spark, sf001, tmp_path):
    d = read_table(spark, sf001, "deliveries")
    folder, root = str(tmp_path / "deliveries"), str(tmp_path / "cache")
    may, june = (d.where(F.month("due_date") == m).coalesce(1) for m in (5, 6))

    def reused():
        return pb.cached_month_sla(spark.read.parquet(folder), "2024-05", root)[1]

    may.write.parquet(folder)
    assert (reused(), reused()) == (False, True)
    june.write.mode("append").parquet(folder)
    assert reused()
    may.limit(3).write.mode("append").parquet(folder)
    assert (reused(), reused()) == (False, True)


def test_chunked_export_caps_every_chunk_and_writes_its_manifest(spark, sf01, tmp_path):
    import glob

    from waybill.sinks.writers import write_chunked
    from waybill.sources.tables import read_table
    d = read_table(spark, sf01, "deliveries")
    n = d.count()
    cap = 1000
    manifest = {r.chunk: r.rows for r in
                write_chunked(d, str(tmp_path / "chunks"), cap,
                              manifest_path=str(tmp_path / "manifest")).collect()}
    chunks = -(-n // cap)
    assert sorted(manifest) == list(range(1, chunks + 1))
    assert all(manifest[c] == cap for c in range(1, chunks)) and manifest[chunks] == n - (chunks - 1) * cap
    for c in manifest:
        assert len(glob.glob(str(tmp_path / "chunks" / f"chunk={c}" / "*.parquet"))) == 1
    assert spark.read.parquet(str(tmp_path / "manifest")).count() == chunks
    written = spark.read.parquet(str(tmp_path / "chunks")).drop("chunk")
    assert written.exceptAll(d).count() == 0 and d.exceptAll(written).count() == 0


def test_per_key_extracts_split_a_hot_key_and_keep_small_keys_whole(spark, tmp_path):
    import glob

    from waybill.sinks.writers import write_by_key
    # One key holds a third of the rows, one key is null, the rest are small;
    # repeated rows are kept.
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("K"), (F.col("id") % 40).cast("string"))).alias("key"),
        (F.col("id") % 1000).alias("value"))
    rows = rows.unionByName(rows.limit(500))
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        written = write_by_key(rows, "key", str(tmp_path / "by_key")).select(*rows.columns)
        assert written.exceptAll(rows).count() == 0 and rows.exceptAll(written).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    # Far under the file cap, the hot key is still written by several tasks.
    assert len(glob.glob(str(tmp_path / "by_key" / "key=HOT" / "*.parquet"))) >= 2
    assert len(glob.glob(str(tmp_path / "by_key" / "key=K1" / "*.parquet"))) == 1

    capped = write_by_key(rows, "key", str(tmp_path / "capped"), max_records_per_file=5_000)
    assert capped.count() == rows.count()
    hot_files = glob.glob(str(tmp_path / "capped" / "key=HOT" / "*.parquet"))
    assert len(hot_files) >= 4
    assert all(spark.read.parquet(f).count() <= 5_000 for f in hot_files)


def test_input_fingerprint_follows_file_changes_not_order(spark, tmp_path):
    import glob
    folder = str(tmp_path / "exports")
    spark.range(1000).repartition(4).write.parquet(folder)
    files = sorted(glob.glob(f"{folder}/*.parquet"))
    first = pb.input_fingerprint(spark.read.parquet(folder))
    assert pb.input_fingerprint(spark.read.parquet(*reversed(files))) == first
    stat = os.stat(files[0])
    os.utime(files[0], ns=(stat.st_atime_ns, stat.st_mtime_ns + 5_000_000_000))
    assert pb.input_fingerprint(spark.read.parquet(folder)) != first
    assert pb.input_fingerprint(spark.read.parquet(*files[1:])) != first


def test_a_split_always_has_both_outputs_and_every_row(spark, tmp_path):
    from waybill.sinks.writers import write_split
    rows = spark.createDataFrame([(1, False), (2, None), (3, True)], "n int, removed boolean")
    for name, own, kept, removed in (("all", rows, [1, 2], [3]), ("none removed", rows.where("n < 3"), [1, 2], [])):
        path = str(tmp_path / name)
        both = write_split(own, "removed", path)
        assert sorted(tuple(r) for r in both.collect()) == [(n, False) for n in kept] + [(n, True) for n in removed]
        for folder, expected in (("removed=false", kept), ("removed=true", removed)):
            assert sorted(r.n for r in spark.read.parquet(f"{path}/{folder}").collect()) == expected
