"""Daily base indicator jobs: the upserted indicator history, missed scans,
weekly metrics, collapse streaks and the weekly trend score.

The indicator export is re-sent with revised numbers; the newest load of a
(day, base) wins. That choice is an aggregate of an ordered struct (map-side
combined), never a window over the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.dates import iso_week_label, iso_week_monday, month_label
from waybill.functions.flags import truthy
from waybill.functions.keys import base_key
from waybill.plans import sqlparts as q
from waybill.sources.tables import read_table

METRIC_COLUMNS = ["base", "state", "due", "sla", "stalled_per_k", "retained_per_k",
                  "cost_per_k", "pnr_per_k", "to_scan", "missed_in", "missed_out", "collapsed",
                  "loaded_at"]
HISTORY_COLUMNS = ["day", "base_key"] + METRIC_COLUMNS


def latest_loads(metrics: DataFrame) -> DataFrame:
    """One row per (day, base key): the row with the greatest ``loaded_at``
    (equal loads: the greatest remaining values, a fixed choice)."""
    newest = F.struct(F.col("loaded_at").alias("_at"), *[F.col(c) for c in METRIC_COLUMNS])
    return (metrics.groupBy("day", base_key("base").alias("base_key"))
            .agg(F.max(newest).alias("_r"))
            .select("day", "base_key", *[F.col("_r." + c).alias(c) for c in METRIC_COLUMNS]))


_LATEST_SQL = f"""(SELECT * EXCLUDE (rn) FROM (
  SELECT day, {q.bk('base')} AS base_key, {", ".join(METRIC_COLUMNS)},
         row_number() OVER (PARTITION BY day, {q.bk('base')}
           ORDER BY loaded_at DESC, {", ".join(c + " DESC" for c in METRIC_COLUMNS)}) AS rn
  FROM base_day_metrics) WHERE rn = 1)"""


# ---------------------------------------------------------------- history upsert

def upsert_history(batch: DataFrame, history_path: str) -> DataFrame:
    """Merge a batch of indicator loads into the history at ``history_path``
    (partitioned by day) and return the history.

    Only the day partitions the batch touches are read and rewritten
    (dynamic partition overwrite). The merge keeps the newest load per key, so
    replaying a batch, or applying batches in any order, gives the same table.
    The merged rows are checkpointed to the shared folder before the
    partitions they were read from are overwritten.
    """
    from waybill.session import cut_lineage
    from waybill.sinks.writers import write_table
    spark = batch.sparkSession
    new = latest_loads(batch)
    merged_input = new
    try:
        existing = spark.read.parquet(history_path)
        # Distinct days of one batch: bounded by the calendar, not the data.
        days = new.select("day").distinct()
        touched = existing.join(F.broadcast(days), "day", "left_semi").select(*HISTORY_COLUMNS)
        merged_input = touched.unionByName(new)
    except Exception as exc:  # no history yet
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
    newest = F.struct(F.col("loaded_at").alias("_at"), *[F.col(c) for c in METRIC_COLUMNS])
    # A day holds one row per base and load, a bounded count: clustering the
    # merge by day writes one file per day partition, and the per-key
    # aggregate reuses that clustering instead of shuffling again.
    merged = (merged_input.repartition("day").groupBy("day", "base_key")
              .agg(F.max(newest).alias("_r"))
              .select("day", "base_key", *[F.col("_r." + c).alias(c) for c in METRIC_COLUMNS]))
    merged = cut_lineage(merged)
    write_table(merged, history_path, partition_by=["day"])
    return spark.read.parquet(history_path).select(*HISTORY_COLUMNS)


def run_indicator_history_upsert(spark: SparkSession, data_dir: str,
                                 history_path: str | None = None) -> DataFrame:
    """Apply the indicator export to a history and return the current rows."""
    from waybill.session import run_dir
    path = history_path or run_dir(spark, "indicator_history") + "/history"
    return upsert_history(read_table(spark, data_dir, "base_day_metrics"), path)


INDICATOR_HISTORY_UPSERT_SQL = f"SELECT day, base_key, {', '.join(METRIC_COLUMNS)} FROM {_LATEST_SQL}"


# ---------------------------------------------------------------- missed scans

def missed_scan_report(metrics: DataFrame) -> DataFrame:
    """Missed inbound and outbound scans and rates at three grains (base-day,
    base, day) in one grouping-sets aggregate over the newest loads."""
    m = latest_loads(metrics)
    agg = m.groupingSets([["day", "base_key"], ["base_key"], ["day"]], "day", "base_key").agg(
        F.grouping_id().alias("gid"), F.sum("missed_in").alias("missed_in"),
        F.sum("missed_out").alias("missed_out"), F.sum("to_scan").alias("to_scan"))
    grain = (F.when(F.col("gid") == 0, "base_day").when(F.col("gid") == 2, "base")
             .otherwise("day"))
    ts = F.col("to_scan")

    def rate(c):
        return F.when(ts.isNotNull() & (ts != 0), c / ts)

    missed = F.col("missed_in") + F.col("missed_out")
    return agg.select(grain.alias("grain"), "day", "base_key", "missed_in", "missed_out",
                      missed.alias("missed"), "to_scan", rate(F.col("missed_in")).alias("rate_in"),
                      rate(F.col("missed_out")).alias("rate_out"), rate(missed).alias("rate"))


def run_missed_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return missed_scan_report(read_table(spark, data_dir, "base_day_metrics"))


MISSED_SCAN_REPORT_SQL = f"""
WITH m AS {_LATEST_SQL},
g AS (
  SELECT 'base_day' AS grain, day, base_key, sum(missed_in) AS mi, sum(missed_out) AS mo, sum(to_scan) AS ts FROM m GROUP BY day, base_key
  UNION ALL SELECT 'base', NULL, base_key, sum(missed_in), sum(missed_out), sum(to_scan) FROM m GROUP BY base_key
  UNION ALL SELECT 'day', day, NULL, sum(missed_in), sum(missed_out), sum(to_scan) FROM m GROUP BY day)
SELECT grain, day, base_key, mi::BIGINT AS missed_in, mo::BIGINT AS missed_out, (mi + mo)::BIGINT AS missed,
       ts::BIGINT AS to_scan,
       CASE WHEN ts <> 0 THEN mi / ts END AS rate_in, CASE WHEN ts <> 0 THEN mo / ts END AS rate_out,
       CASE WHEN ts <> 0 THEN (mi + mo) / ts END AS rate
FROM g
"""


def leader_peak_days(metrics: DataFrame) -> DataFrame:
    """The base key with the most missed scans overall (ties: smallest key) and
    every day on which its missed scans equal its daily maximum."""
    m = latest_loads(metrics).withColumn("missed", F.col("missed_in") + F.col("missed_out"))
    totals = m.groupBy("base_key").agg(F.sum("missed").alias("total_missed"),
                                       F.max("missed").alias("peak"))
    leader = totals.orderBy(F.col("total_missed").desc(), F.col("base_key").asc()).limit(1)
    return (m.join(F.broadcast(leader), "base_key")
            .where(F.col("missed") == F.col("peak"))
            .select("base_key", "total_missed", "day", "missed"))


def run_leader_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return leader_peak_days(read_table(spark, data_dir, "base_day_metrics"))


LEADER_PEAK_DAYS_SQL = f"""
WITH m AS (SELECT *, missed_in + missed_out AS missed FROM {_LATEST_SQL}),
l AS (SELECT base_key, sum(missed)::BIGINT AS total_missed, max(missed) AS peak FROM m GROUP BY 1
      ORDER BY total_missed DESC, base_key LIMIT 1)
SELECT m.base_key, l.total_missed, m.day, m.missed FROM m JOIN l ON m.base_key = l.base_key
WHERE m.missed = l.peak
"""


def metrics_long(metrics: DataFrame, measures=("due", "to_scan", "missed_in", "missed_out")) -> DataFrame:
    """Weekly sums per base key, from wide measure columns to long rows."""
    m = latest_loads(metrics).withColumn("week", iso_week_label("day"))
    wide = m.groupBy("base_key", "week").agg(*[F.sum(c).cast("long").alias(c) for c in measures])
    return wide.unpivot(["base_key", "week"], list(measures), "metric", "value")


def run_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_long(read_table(spark, data_dir, "base_day_metrics"))


METRICS_LONG_SQL = f"""
WITH w AS (SELECT base_key, strftime(day, '%G-W%V') AS week, sum(due)::BIGINT AS due,
                  sum(to_scan)::BIGINT AS to_scan, sum(missed_in)::BIGINT AS missed_in,
                  sum(missed_out)::BIGINT AS missed_out FROM {_LATEST_SQL} GROUP BY 1, 2)
SELECT base_key, week, 'due' AS metric, due AS value FROM w
UNION ALL SELECT base_key, week, 'to_scan', to_scan FROM w
UNION ALL SELECT base_key, week, 'missed_in', missed_in FROM w
UNION ALL SELECT base_key, week, 'missed_out', missed_out FROM w
"""


# ---------------------------------------------------------------- streaks

def flagged_days(metrics: DataFrame, flag_col: str = "collapsed") -> DataFrame:
    """Distinct (base key, day) with any row flagged (reloads do not matter)."""
    return (metrics.where(truthy(flag_col))
            .select(base_key("base").alias("base_key"), "day").distinct())


def streaks(days: DataFrame, key: str = "base_key", day: str = "day") -> DataFrame:
    """Maximal runs of consecutive days per key, cut at month ends.

    Gaps-and-islands: inside a (key, month) partition -- at most 31 rows --
    ``day - row_number`` is constant along a run."""
    w = Window.partitionBy(key, F.trunc(day, "month")).orderBy(day)
    runs = days.withColumn("_g", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
    return (runs.groupBy(key, F.trunc(day, "month").alias("_m"), "_g")
            .agg(F.min(day).alias("start_day"), F.max(day).alias("end_day"),
                 F.count(F.lit(1)).cast("int").alias("length"))
            .select(key, "start_day", "end_day", "length"))


def collapse_streaks(metrics: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a base key was flagged as collapsed
    (start, end, length), cut at month ends; flags are read in any of the
    exported spellings."""
    return streaks(flagged_days(metrics))


def run_collapse_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return collapse_streaks(read_table(spark, data_dir, "base_day_metrics"))


_FLAGGED_SQL = f"""(SELECT DISTINCT {q.bk('base')} AS base_key, day FROM base_day_metrics
  WHERE upper(trim(collapsed)) IN ('Y', 'YES', 'SIM', 'S', '1', 'TRUE'))"""

COLLAPSE_STREAKS_SQL = f"""
SELECT base_key, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS length
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY base_key, date_trunc('month', day) ORDER BY day) AS INTEGER) AS g
      FROM {_FLAGGED_SQL})
GROUP BY base_key, date_trunc('month', day), g
"""


def streak_summary(metrics: DataFrame) -> DataFrame:
    """Per (month, base key) present in the table: flagged rows, distinct
    flagged days, longest run and its earliest start, and the day list;
    months without flags get zeros."""
    m = metrics.select(month_label("day").alias("month"), base_key("base").alias("base_key"),
                       "day", truthy("collapsed").alias("flag"))
    groups = m.groupBy("month", "base_key").agg(
        F.count_if("flag").alias("flagged_rows"),
        F.count_distinct(F.when(F.col("flag"), F.col("day"))).alias("days"),
        F.array_join(F.sort_array(F.collect_set(
            F.when(F.col("flag"), F.date_format("day", "dd")))), ", ").alias("day_list"))
    runs = streaks(flagged_days(metrics)).withColumn("month", month_label("start_day"))
    best = runs.groupBy("month", "base_key").agg(F.min(F.struct(
        (-F.col("length")).alias("nl"), F.col("start_day").alias("s"))).alias("b"))
    return (groups.join(best, ["month", "base_key"], "left")
            .select("month", "base_key", "flagged_rows", "days",
                    F.coalesce(-F.col("b.nl"), F.lit(0)).cast("int").alias("longest"),
                    F.col("b.s").alias("longest_start"), "day_list"))


def run_streak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return streak_summary(read_table(spark, data_dir, "base_day_metrics"))


STREAK_SUMMARY_SQL = f"""
WITH m AS (SELECT strftime(day, '%Y-%m') AS month, {q.bk('base')} AS base_key, day,
                  coalesce(upper(trim(collapsed)) IN ('Y', 'YES', 'SIM', 'S', '1', 'TRUE'), false) AS flag
           FROM base_day_metrics),
g AS (SELECT month, base_key, count(*) FILTER (WHERE flag) AS flagged_rows,
             count(DISTINCT day) FILTER (WHERE flag) AS days,
             coalesce(array_to_string(list_sort(list_distinct(list(strftime(day, '%d')) FILTER (WHERE flag))), ', '), '') AS day_list
      FROM m GROUP BY 1, 2),
r AS ({COLLAPSE_STREAKS_SQL}),
b AS (SELECT strftime(start_day, '%Y-%m') AS month, base_key, max(length) AS longest,
             arg_min(start_day, (-length, start_day)) AS longest_start FROM r GROUP BY 1, 2)
SELECT g.month, g.base_key, flagged_rows, days, CAST(coalesce(longest, 0) AS INTEGER) AS longest,
       longest_start, day_list
FROM g LEFT JOIN b ON g.month = b.month AND g.base_key IS NOT DISTINCT FROM b.base_key
"""


# ---------------------------------------------------------------- trend

TREND_WEIGHTS = {"sla": 0.40, "stalled_per_k": 0.30, "retained_per_k": 0.20,
                 "pnr_per_k": 0.05, "cost_per_k": 0.05}


def weekly_trend_score(metrics: DataFrame, week: str = "2024-W22") -> DataFrame:
    """Score each base key's change between its first and last indicator day
    of an ISO week: 0.40 x SLA gain in points plus weighted falls of the
    per-1000 stalled, retained, PNR and cost rates; a term with a missing
    side is 0. ``improving`` at >= 5, ``worsening`` at <= -5."""
    monday = dt.date.fromisoformat(iso_week_monday(week))
    sunday = monday + dt.timedelta(days=6)
    m = latest_loads(metrics).where(F.col("day").between(F.lit(monday.isoformat()).cast("date"),
                                                         F.lit(sunday.isoformat()).cast("date")))
    vals = F.struct("day", "sla", "stalled_per_k", "retained_per_k", "pnr_per_k", "cost_per_k")
    fl = m.groupBy("base_key").agg(F.min_by(vals, "day").alias("f"), F.max_by(vals, "day").alias("l"))

    def term(weight, expr):
        return F.coalesce(F.lit(weight) * expr, F.lit(0.0))

    score = (F.coalesce(F.lit(0.40) * (F.col("l.sla") - F.col("f.sla")) * 100, F.lit(0.0))
             + term(0.30, F.col("f.stalled_per_k") - F.col("l.stalled_per_k"))
             + term(0.20, F.col("f.retained_per_k") - F.col("l.retained_per_k"))
             + term(0.05, F.col("f.pnr_per_k") - F.col("l.pnr_per_k"))
             + term(0.05, F.col("f.cost_per_k") - F.col("l.cost_per_k")))
    out = fl.select("base_key", F.col("f.day").alias("first_day"), F.col("l.day").alias("last_day"),
                    score.alias("score"))
    trend = (F.when(F.col("score") >= 5, "improving").when(F.col("score") <= -5, "worsening")
             .otherwise("stable"))
    return out.withColumn("trend", trend)


def run_weekly_trend_score(spark: SparkSession, data_dir: str, week: str = "2024-W22") -> DataFrame:
    return weekly_trend_score(read_table(spark, data_dir, "base_day_metrics"), week)


WEEKLY_TREND_SCORE_SQL = f"""
WITH m AS (SELECT * FROM {_LATEST_SQL} WHERE day BETWEEN DATE '2024-05-27' AND DATE '2024-06-02'),
fl AS (SELECT base_key, min(day) AS first_day, max(day) AS last_day FROM m GROUP BY 1),
x AS (SELECT fl.base_key, first_day, last_day,
        coalesce(0.40 * (l.sla - f.sla) * 100, 0.0)
        + coalesce(0.30 * (f.stalled_per_k - l.stalled_per_k), 0.0)
        + coalesce(0.20 * (f.retained_per_k - l.retained_per_k), 0.0)
        + coalesce(0.05 * (f.pnr_per_k - l.pnr_per_k), 0.0)
        + coalesce(0.05 * (f.cost_per_k - l.cost_per_k), 0.0) AS score
      FROM fl JOIN m f ON f.base_key = fl.base_key AND f.day = fl.first_day
      JOIN m l ON l.base_key = fl.base_key AND l.day = fl.last_day)
SELECT base_key, first_day, last_day, score,
       CASE WHEN score >= 5 THEN 'improving' WHEN score <= -5 THEN 'worsening' ELSE 'stable' END AS trend
FROM x
"""
