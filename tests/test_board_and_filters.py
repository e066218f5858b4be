"""Indicator board, filter options, tracked lead times, and lists kept beside reports."""

import datetime as dt
import random

import pytest

from table_compare import assert_same, duck, rows_of_spark
from waybill.functions.keys import base_key
from waybill.plans import board, filters, leadtimes, members, routes, weekly
from waybill.session import shared_dir
from waybill.sources.tables import read_table

DELIVERY = ("shipment_id string, base string, regional string, driver string, city string, due_date date, "
            "delivered_at timestamp_ntz, on_time_flag string, shift string, product string, source_file string, file_row int")


def delivery(ship="1", base="A", due=dt.date(2024, 6, 3), at=None, flag="Y", file="f.csv"):
    return (ship, base, None, None, None, due, at, flag, None, None, file, 1)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_board_and_options_equal_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(board.run_base_indicator_board(spark, data), duck(data), board.BASE_INDICATOR_BOARD_SQL)
    assert_same(filters.run_backlog_filter_options(spark, data), duck(data), filters.BACKLOG_FILTER_OPTIONS_SQL)


def test_bases_known_to_one_table_only(spark):
    noon = dt.datetime(2024, 6, 20, 12)
    rows = board.base_indicator_board(
        spark.createDataFrame([delivery(base="due"), delivery(base=" Due ", flag="N"), delivery(base=None)], DELIVERY),
        spark.createDataFrame([("1", "held", 11, noon.date()), ("1", "HELD", 11, noon.date()), ("2", "held", 10, noon.date()),
                               ("3", "held", 99, dt.date(2024, 6, 1))],
                              "shipment_id string, base string, days_retained int, snapshot_day date"),
        spark.createDataFrame([("1", "still", dt.datetime(2024, 6, 25, 23, 59)), ("2", "still", dt.datetime(2024, 6, 26)),
                               ("3", "still", None)], "shipment_id string, latest_base string, last_operation_at timestamp_ntz"),
        spark.createDataFrame([("cost", "1.234,56", "01/06/2024"), ("cost", None, "2024-06-30"), ("due", "2,00", "45473"),
                               ("cost", "9", "01/07/2024")], "base string, amount_text string, registered_text string"),
        spark.createDataFrame([("told", noon), ("told", dt.datetime(2024, 7, 1))], "base string, registered_at timestamp_ntz"),
        "2024-06")
    got = {r.base_key: tuple(float(v) if v is not None else None for v in r[1:]) for r in rows.collect()}
    none = (None,) * 4
    assert got == {"DUE": (2, .5, 0, 0, 2, 0, 0, 0, 1000, 0), "HELD": (0, None, 1, 0, 0, 0, *none),
                   "STILL": (0, None, 0, 1, 0, 0, *none), "COST": (0, None, 0, 0, 1234.56, 0, *none),
                   "TOLD": (0, None, 0, 0, 0, 1, *none)}


@pytest.mark.parametrize("seed", range(4))
def test_options_equal_plain_counts_for_any_choice(spark, odd, seed):
    draw = random.Random(seed)
    parcels = read_table(spark, odd, "parcel_status")
    rows = parcels.select("shipment_id", "unit", base_key("latest_base").alias("base"), "last_operation", "problem_name",
                          "last_operation_at").collect()

    def clean(v):
        return None if v is None else v.strip(" ").upper()

    values = {"unit": [clean(r.unit) for r in rows], "base": [r.base for r in rows],
              "operation": [clean(r.last_operation) for r in rows], "problem": [clean(r.problem_name) for r in rows]}
    chosen = {f: [v.lower() for v in draw.sample(sorted({v for v in own if v}), 3)] for f, own in values.items() if draw.random() < .6}
    want = {}
    for i, r in enumerate(rows):
        if r.last_operation_at is None or not dt.datetime(2024, 5, 1) <= r.last_operation_at < dt.datetime(2024, 6, 25):
            continue
        if (dt.date(2024, 7, 1) - r.last_operation_at.date()).days < 10:
            continue
        for f, own in values.items():
            if own[i]:
                want.setdefault((f, own[i]), set()).add(r.shipment_id.strip(" "))
            if chosen.get(f) and own[i] not in [v.upper() for v in chosen[f]]:
                break
    got = filters.filter_options(parcels, "2024-05-01 00:00:00", "2024-06-25 00:00:00", 10, chosen)
    assert {(r.filter, r.option): r.parcels for r in got.collect()} == {k: len(v) for k, v in want.items()}


def test_stages_from_recorded_events(spark):
    day = dt.date(2024, 5, 10)

    def at(hour):
        return None if hour is None else dt.datetime(2024, 5, 9) + dt.timedelta(hours=hour)

    tracked = [("1", day, 0, 10, 12, 15), ("1", day, 0, 10, 12, 15), ("2", day, 0, None, 12, 14), ("3", day, 5, 4, 6, None),
               ("4", dt.date(2024, 6, 1), 0, 1, 2, 3)]
    tracking = spark.createDataFrame([(s, d, *map(at, hours)) for s, d, *hours in tracked],
                                     "shipment_id string, due_date date, dispatched_at timestamp_ntz, "
                                     "hub_arrived_at timestamp_ntz, out_for_delivery_at timestamp_ntz, signed_at timestamp_ntz")
    deliveries = spark.createDataFrame(
        [delivery(" 1", "late base", day, at(90)), delivery("1-001", "a_b", day, at(15)), delivery("2", "A-B", day),
         delivery("3", "C", day), delivery("3", "C", dt.date(2024, 5, 11))], DELIVERY)
    stages = leadtimes.tracked_stages(tracking, deliveries)
    assert sorted(map(tuple, stages.collect()), key=str) == sorted([
        ("1", "A-B", "2024-05", 10., 2., 3.), ("2", "A-B", "2024-05", None, None, 2.), ("3", "C", "2024-05", None, 2., None),
        ("4", None, "2024-06", 1., 1., 1.)], key=str)
    means = {r.base: tuple(r)[1:] for r in leadtimes.stage_lead_times(stages).collect()}
    assert means == {"A-B": (2, 10., 2., 2.5, 14.5), "C": (1, None, 2., None, 2.), None: (1, 1., 1., 1., 3.)}


def test_holidays_on_saturdays_are_reported(spark):
    days = [dt.date(2024, 9, d) for d in (2, 6, 7, 8)]  # the 7th is a holiday, and a Saturday
    deliveries = spark.createDataFrame([delivery(due=d) for d in days], DELIVERY)
    registry = spark.createDataFrame([("A", None)], "base_name string, coordinator string")
    report = weekly.week_to_date_report(deliveries, registry, dt.date(2024, 9, 9))
    assert sorted((r.part, r.total) for r in report.collect()) == [("mon_sat", 3), ("sunday", 1)]


def test_lists_beside_the_reports(spark, odd, sf01):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())

    def newest(job, name):
        folders = files.listStatus(hadoop.Path(f"{shared_dir(spark)}/waybill/{job}"))
        return spark.read.parquet(f"{max(folders, key=lambda f: f.getModificationTime()).getPath()}/{name}")

    weekly.run_week_to_date_report(spark, odd)
    listed = newest("week-to-date", "bases_without_coordinator")
    assert rows_of_spark(listed) == rows_of_spark(
        newest("week-to-date", "report").where("coordinator is null").select("base_key").distinct())
    members.run_member_base_extract(spark, odd)
    with_members = newest("member-deliveries", "deliveries").select("source_file").distinct()
    without = newest("member-deliveries", "exports_without_members")
    exports = read_table(spark, odd, "deliveries").select("source_file").distinct().count()
    assert without.count() + with_members.count() == exports and without.join(with_members, "source_file").isEmpty()
    routes.run_replace_route_stops(spark, sf01)
    rejected = newest("route-stops", "rejected_edits").select("route_id", "sent_at")
    assert_same(rejected, duck(sf01), """SELECT route_id, sent_at FROM route_edits GROUP BY ALL
                HAVING NOT bool_or(action = 'delete') AND count(*) FILTER (trim(address) <> '') = 0""")
