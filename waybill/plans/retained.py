"""Retained-parcel jobs: the exemption funnel, grids, snapshot reads,
day-over-day and week-over-week comparisons, and quantities.

The funnel joins each retained parcel to the earliest return, problem and
custody event of its shipment (one row per shipment each), so the three
joins share the shipment-id partitioning and keep the parcel row count. The
stage that removes a row is one ``CASE``: a single pass yields the result,
the removed rows per stage and the stage counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.dates import iso_week_label, iso_week_monday
from waybill.functions.keys import base_key, shipment_key
from waybill.operators.conform import month_bounds, prior_month
from waybill.operators.events import earliest
from waybill.plans import sqlparts as q
from waybill.sources.tables import read_table

RETAINED_COLUMNS = ["shipment_id", "updated_at", "regional", "base", "days_retained",
                    "snapshot_day"]
STAGES = ["selected", "return", "problem", "custody"]


def _load(spark, data_dir):
    return [read_table(spark, data_dir, n) for n in
            ("retained_parcels", "return_requests", "problem_scans", "custody_log")]


# ---------------------------------------------------------------- funnel

def retained_funnel(retained: DataFrame, returns: DataFrame, problems: DataFrame,
                    custody: DataFrame, day: str = "2024-06-30",
                    regionals=("GP", "PA", "GO"), min_days: int = 6,
                    custody_days: int = 9) -> DataFrame:
    """Retained rows of ``day`` held over ``min_days`` in the chosen regionals,
    each with ``removed_by``: the first exemption that removes it ('return',
    'problem', 'custody') or null when it remains."""
    start = (retained
             .where((F.col("snapshot_day") == F.lit(day).cast("date"))
                    & (F.col("days_retained") > min_days)
                    & F.upper(F.trim("regional")).isin(*[r.upper() for r in regionals]))
             .withColumn("ship", shipment_key("shipment_id")))
    ret = earliest(returns, "requested_at", "first_return")
    prob = earliest(problems, "scanned_at", "first_problem")
    cust = earliest(custody, "registered_at", "first_custody")
    j = start.join(ret, "ship", "left").join(prob, "ship", "left").join(cust, "ship", "left")
    removed_by = (
        F.when(F.col("first_return") > F.col("updated_at"), "return")
        .when(F.col("first_problem") >= F.col("updated_at"), "problem")
        .when(F.col("updated_at") <= F.col("first_custody")
              + F.make_dt_interval(F.lit(custody_days)), "custody"))
    return j.select(*RETAINED_COLUMNS, removed_by.alias("removed_by"))


def funnel_counts(funnel: DataFrame) -> DataFrame:
    """One row per stage in order with rows removed there and rows remaining."""
    c = funnel.agg(F.count(F.lit(1)).alias("n"),
                   *[F.count_if(F.col("removed_by") == s).alias(s) for s in STAGES[1:]])
    removed = [F.lit(0).cast("long")] + [F.col(s) for s in STAGES[1:]]
    rows = []
    gone = F.lit(0).cast("long")
    for i, s in enumerate(STAGES):
        gone = gone + removed[i]
        rows.append(F.struct(F.lit(i).alias("i"), F.lit(s).alias("stage"),
                             removed[i].cast("long").alias("removed"),
                             (F.col("n") - gone).cast("long").alias("remaining")))
    return (c.select(F.explode(F.array(*rows)).alias("x"))
            .select("x.stage", "x.removed", "x.remaining"))


def run_retained_funnel_counts(spark: SparkSession, data_dir: str,
                               day: str = "2024-06-30") -> DataFrame:
    """Rows at each stage of the retained-parcel funnel for ``day``: the
    start, then after the return, problem and custody exemptions."""
    return funnel_counts(retained_funnel(*_load(spark, data_dir), day=day))


def run_retained_parcel_report(spark: SparkSession, data_dir: str, day: str = "2024-06-30",
                               out_dir: str | None = None) -> DataFrame:
    """Write the removed rows per stage, the stage counts and the dated
    snapshot of what remains; return the remaining rows."""
    from waybill.session import run_dir
    from waybill.sinks.writers import read_back, write_table
    out = out_dir or run_dir(spark, "retained_parcel_report")
    funnel = retained_funnel(*_load(spark, data_dir), day=day)
    staged = funnel.withColumn("stage", F.coalesce("removed_by", F.lit("remaining"))).drop(
        "removed_by")
    write_table(staged, f"{out}/by_stage", partition_by=["stage"])
    written = read_back(staged, f"{out}/by_stage")
    write_table(funnel_counts(written.select(
        *RETAINED_COLUMNS, F.when(F.col("stage") != "remaining", F.col("stage"))
        .alias("removed_by"))).coalesce(1), f"{out}/stage_counts")
    remaining = written.where(F.col("stage") == "remaining").select(*RETAINED_COLUMNS)
    write_table(remaining, f"{out}/snapshot", partition_by=["snapshot_day"])
    return read_back(remaining, f"{out}/snapshot")


_FUNNEL_SQL = """
WITH s AS (SELECT * FROM retained_parcels WHERE snapshot_day = DATE '2024-06-30' AND days_retained > 6
           AND upper(trim(regional)) IN ('GP', 'PA', 'GO')),
r AS (SELECT trim(shipment_id) AS ship, min(requested_at) AS fr FROM return_requests GROUP BY 1),
p AS (SELECT trim(shipment_id) AS ship, min(scanned_at) AS fp FROM problem_scans
      WHERE shipment_id IS NOT NULL GROUP BY 1),
c AS (SELECT trim(shipment_id) AS ship, min(registered_at) AS fc FROM custody_log GROUP BY 1),
f AS (SELECT s.*, CASE WHEN fr > updated_at THEN 'return' WHEN fp >= updated_at THEN 'problem'
                       WHEN updated_at <= fc + INTERVAL 9 DAY THEN 'custody' END AS removed_by
      FROM s LEFT JOIN r ON trim(s.shipment_id) = r.ship LEFT JOIN p ON trim(s.shipment_id) = p.ship
      LEFT JOIN c ON trim(s.shipment_id) = c.ship)
"""

RETAINED_PARCEL_REPORT_SQL = _FUNNEL_SQL + f"""
SELECT {", ".join(RETAINED_COLUMNS)} FROM f WHERE removed_by IS NULL
"""

RETAINED_FUNNEL_COUNTS_SQL = _FUNNEL_SQL + """
, n AS (SELECT count(*) AS n, count(*) FILTER (WHERE removed_by = 'return') AS r,
               count(*) FILTER (WHERE removed_by = 'problem') AS p,
               count(*) FILTER (WHERE removed_by = 'custody') AS c FROM f)
SELECT 'selected' AS stage, 0::BIGINT AS removed, n AS remaining FROM n
UNION ALL SELECT 'return', r, n - r FROM n
UNION ALL SELECT 'problem', p, n - r - p FROM n
UNION ALL SELECT 'custody', c, n - r - p - c FROM n
"""


# ---------------------------------------------------------------- snapshots

def retained_snapshot_read(retained: DataFrame, day: str = "2024-06-15") -> DataFrame:
    """One day's retained snapshot (a partition filter on ``snapshot_day``);
    an absent day gives an empty result."""
    return retained.where(F.col("snapshot_day") == F.lit(day).cast("date")).select(
        *RETAINED_COLUMNS)


def run_retained_snapshot_read(spark: SparkSession, data_dir: str,
                               day: str = "2024-06-15") -> DataFrame:
    return retained_snapshot_read(read_table(spark, data_dir, "retained_parcels"), day)


RETAINED_SNAPSHOT_READ_SQL = f"""
SELECT {", ".join(RETAINED_COLUMNS)} FROM retained_parcels WHERE snapshot_day = DATE '2024-06-15'
"""


def retained_snapshot_diff(retained: DataFrame, previous: str = "2024-06-29",
                           today: str = "2024-06-30", top: int = 5) -> DataFrame:
    """Change in retained parcels per base key between two days, bases that
    fell to zero (or appeared) included, with the top rises and falls."""
    p, t = F.lit(previous).cast("date"), F.lit(today).cast("date")
    d = retained.where(F.col("snapshot_day").isin(p, t))
    agg = d.groupBy(base_key("base").alias("base_key")).agg(
        F.count_if(F.col("snapshot_day") == p).alias("previous"),
        F.count_if(F.col("snapshot_day") == t).alias("today"))
    agg = agg.withColumn("delta", F.col("today") - F.col("previous"))
    up = Window.orderBy(F.col("delta").desc(), F.col("base_key").asc_nulls_last())
    down = Window.orderBy(F.col("delta").asc(), F.col("base_key").asc_nulls_last())
    ranked = (agg.withColumn("_u", F.when(F.col("delta") > 0, F.row_number().over(up)))
              .withColumn("_d", F.when(F.col("delta") < 0, F.row_number().over(down))))
    return ranked.select(
        "base_key", "previous", "today", "delta",
        F.when(F.col("_u") <= top, F.col("_u")).cast("int").alias("rising_rank"),
        F.when(F.col("_d") <= top, F.col("_d")).cast("int").alias("falling_rank"))


def run_retained_snapshot_diff(spark: SparkSession, data_dir: str, previous: str = "2024-06-29",
                               today: str = "2024-06-30") -> DataFrame:
    return retained_snapshot_diff(read_table(spark, data_dir, "retained_parcels"), previous, today)


RETAINED_SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT {q.bk('base')} AS base_key,
                  count(*) FILTER (WHERE snapshot_day = DATE '2024-06-29') AS previous,
                  count(*) FILTER (WHERE snapshot_day = DATE '2024-06-30') AS today
           FROM retained_parcels WHERE snapshot_day IN (DATE '2024-06-29', DATE '2024-06-30') GROUP BY 1),
b AS (SELECT *, today - previous AS delta FROM a),
u AS (SELECT base_key, row_number() OVER (ORDER BY delta DESC, base_key NULLS LAST) AS r FROM b WHERE delta > 0),
d AS (SELECT base_key, row_number() OVER (ORDER BY delta, base_key NULLS LAST) AS r FROM b WHERE delta < 0)
SELECT b.base_key, previous, today, delta,
       CAST(CASE WHEN u.r <= 5 THEN u.r END AS INTEGER) AS rising_rank,
       CAST(CASE WHEN d.r <= 5 THEN d.r END AS INTEGER) AS falling_rank
FROM b LEFT JOIN u ON b.base_key IS NOT DISTINCT FROM u.base_key
LEFT JOIN d ON b.base_key IS NOT DISTINCT FROM d.base_key
"""


def _week_range(label: str) -> tuple[str, str]:
    monday = dt.date.fromisoformat(iso_week_monday(label))
    return monday.isoformat(), (monday + dt.timedelta(days=6)).isoformat()


def retained_week_compare(retained: DataFrame, week_a: str = "2024-W25",
                          week_b: str = "2024-W26", critical_days: int = 10) -> DataFrame:
    """Totals and critical parcels (held over ``critical_days``) per base key
    for two ISO weeks, with change, index and rank, from one scan."""
    a0, a1 = _week_range(week_a)
    b0, b1 = _week_range(week_b)
    in_a = F.col("snapshot_day").between(F.lit(a0).cast("date"), F.lit(a1).cast("date"))
    in_b = F.col("snapshot_day").between(F.lit(b0).cast("date"), F.lit(b1).cast("date"))
    crit = F.coalesce(F.col("days_retained") > critical_days, F.lit(False))
    agg = (retained.where(in_a | in_b)
           .groupBy(base_key("base").alias("base_key"))
           .agg(F.count_if(in_a).alias("total_a"), F.count_if(in_b).alias("total_b"),
                F.count_if(in_a & crit).alias("critical_a"),
                F.count_if(in_b & crit).alias("critical_b")))
    delta = F.col("total_b") - F.col("total_a")
    rank = F.row_number().over(Window.orderBy(F.col("total_b").desc(),
                                              F.col("base_key").asc_nulls_last()))
    return agg.select(
        "base_key", "total_a", "total_b", "critical_a", "critical_b", delta.alias("delta"),
        F.when(F.col("total_a") > 0, delta * 100 / F.col("total_a")).alias("change_pct"),
        F.when(F.col("critical_b") > 0, F.col("total_b") / F.col("critical_b") * 100)
        .alias("index_b"), rank.cast("int").alias("rank"))


def run_retained_week_compare(spark: SparkSession, data_dir: str, week_a: str = "2024-W25",
                              week_b: str = "2024-W26") -> DataFrame:
    return retained_week_compare(read_table(spark, data_dir, "retained_parcels"), week_a, week_b)


RETAINED_WEEK_COMPARE_SQL = f"""
WITH a AS (SELECT {q.bk('base')} AS base_key,
  count(*) FILTER (WHERE snapshot_day BETWEEN DATE '2024-06-17' AND DATE '2024-06-23') AS total_a,
  count(*) FILTER (WHERE snapshot_day BETWEEN DATE '2024-06-24' AND DATE '2024-06-30') AS total_b,
  count(*) FILTER (WHERE snapshot_day BETWEEN DATE '2024-06-17' AND DATE '2024-06-23' AND days_retained > 10) AS critical_a,
  count(*) FILTER (WHERE snapshot_day BETWEEN DATE '2024-06-24' AND DATE '2024-06-30' AND days_retained > 10) AS critical_b
  FROM retained_parcels WHERE snapshot_day BETWEEN DATE '2024-06-17' AND DATE '2024-06-30' GROUP BY 1)
SELECT base_key, total_a, total_b, critical_a, critical_b, total_b - total_a AS delta,
       CASE WHEN total_a > 0 THEN (total_b - total_a) * 100 / total_a END AS change_pct,
       CASE WHEN critical_b > 0 THEN total_b / critical_b * 100 END AS index_b,
       CAST(row_number() OVER (ORDER BY total_b DESC, base_key NULLS LAST) AS INTEGER) AS rank
FROM a
"""


# ---------------------------------------------------------------- grid

def retained_grid(retained: DataFrame, as_of: str = "2024-07-01", n_weeks: int = 3,
                  n_days: int = 5) -> DataFrame:
    """Retained parcels per base key over prior month, month to yesterday, the
    latest ``n_weeks`` ISO weeks with rows (clipped to the month and
    yesterday) and the latest ``n_days`` days with rows; zero-filled for every
    base key present in the month.

    Rows are reduced to (base, day) counts; the week and day labels are a
    top-k of that small table (at most ``n_weeks + n_days`` labels, read to
    the driver as parameters); one conditional aggregate then builds every
    cell, so no base x period cross join is needed."""
    y = dt.date.fromisoformat(as_of) - dt.timedelta(days=1)
    month = y.strftime("%Y-%m")
    first, _ = month_bounds(month)
    p_first, p_last = month_bounds(prior_month(month))
    in_month = F.col("snapshot_day").between(F.lit(first).cast("date"), F.lit(y.isoformat()).cast("date"))
    # Distinct snapshot days are bounded by the calendar, not by the data size,
    # and this scan reads no other column.
    present_days = sorted(r[0] for r in retained.where(F.col("snapshot_day") <= F.lit(y))
                          .select("snapshot_day").distinct().collect())
    month_days = [d for d in present_days if d >= dt.date.fromisoformat(first)]
    weeks = sorted({f"{d.isocalendar()[0]}-W{d.isocalendar()[1]:02d}" for d in month_days},
                   reverse=True)[:n_weeks]
    days = present_days[::-1][:n_days]
    oldest = min([dt.date.fromisoformat(p_first), *days])
    daily = (retained.where(F.col("snapshot_day").between(F.lit(oldest), F.lit(y)))
             .groupBy(base_key("base").alias("base_key"), "snapshot_day")
             .agg(F.count(F.lit(1)).alias("n")))
    cells = [("prior_month", F.col("snapshot_day").between(F.lit(p_first).cast("date"),
                                                           F.lit(p_last).cast("date"))),
             ("month", in_month)]
    cells += [(w, in_month & (iso_week_label("snapshot_day") == w)) for w in weeks]
    cells += [(d.isoformat(), F.col("snapshot_day") == F.lit(d)) for d in days]
    wide = daily.groupBy("base_key").agg(
        F.sum(F.when(in_month, F.col("n"))).alias("_present"),
        *[F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).alias(f"c{i}")
          for i, (_, c) in enumerate(cells)])
    stacked = F.explode(F.array(*[F.struct(F.lit(label).alias("period"),
                                           F.col(f"c{i}").cast("long").alias("parcels"))
                                  for i, (label, _) in enumerate(cells)]))
    out = (wide.where(F.col("_present") > 0).select("base_key", stacked.alias("x"))
           .select("base_key", "x.period", "x.parcels"))
    return out


def run_retained_grid(spark: SparkSession, data_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    return retained_grid(read_table(spark, data_dir, "retained_parcels"), as_of)


RETAINED_GRID_SQL = f"""
WITH d AS (SELECT {q.bk('base')} AS base_key, snapshot_day FROM retained_parcels
           WHERE snapshot_day <= DATE '2024-06-30'),
m AS (SELECT * FROM d WHERE snapshot_day >= DATE '2024-06-01'),
w AS (SELECT DISTINCT strftime(snapshot_day, '%G-W%V') AS w FROM m ORDER BY w DESC LIMIT 3),
dd AS (SELECT DISTINCT snapshot_day FROM d ORDER BY snapshot_day DESC LIMIT 5),
periods AS (SELECT 'prior_month' AS period UNION ALL SELECT 'month' UNION ALL SELECT w FROM w
            UNION ALL SELECT strftime(snapshot_day, '%Y-%m-%d') FROM dd),
cells AS (
  SELECT base_key, 'prior_month' AS period FROM d WHERE snapshot_day BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
  UNION ALL SELECT base_key, 'month' FROM m
  UNION ALL SELECT base_key, strftime(snapshot_day, '%G-W%V') FROM m WHERE strftime(snapshot_day, '%G-W%V') IN (SELECT w FROM w)
  UNION ALL SELECT base_key, strftime(snapshot_day, '%Y-%m-%d') FROM d WHERE snapshot_day IN (SELECT snapshot_day FROM dd)),
b AS (SELECT DISTINCT base_key FROM m)
SELECT b.base_key, p.period,
       (SELECT count(*) FROM cells c WHERE c.base_key IS NOT DISTINCT FROM b.base_key AND c.period = p.period) AS parcels
FROM b, periods p
"""


# ---------------------------------------------------------------- quantity

BUCKET_COLUMNS = ("retained_5d", "retained_7d", "retained_10d", "retained_15d",
                  "retained_over_10d", "retained_over_15d")


def retained_quantity(df: DataFrame, as_of: str = "2024-07-01", day_col: str = "snapshot_day",
                      bucket_columns=BUCKET_COLUMNS, orders_col: str = "orders",
                      id_col: str = "shipment_id") -> DataFrame:
    """Quantity per row, chosen from the columns the export has: the sum of
    its age-bucket columns when present; else the orders column (one per row
    when it sums to zero and ids exist); else one per row. Rows after
    yesterday are cut. The choice is made from the schema, so every row is
    computed by the same native expression."""
    yesterday = (dt.date.fromisoformat(as_of) - dt.timedelta(days=1)).isoformat()
    present = [c for c in bucket_columns if c in df.columns]
    if present:
        qty = sum((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in present), F.lit(0.0))
    elif orders_col in df.columns:
        total = df.agg(F.sum(F.coalesce(F.col(orders_col).cast("double"), F.lit(0.0)))).first()[0]
        qty = F.when((F.lit(total or 0.0) == 0) & F.col(id_col).isNotNull(), F.lit(1.0)).otherwise(
            F.coalesce(F.col(orders_col).cast("double"), F.lit(0.0)))
    else:
        qty = F.lit(1.0)
    out = df.where(F.col(day_col) <= F.lit(yesterday).cast("date"))
    return out.withColumn("quantity", F.bround(qty, 0).cast("long"))


def run_retained_quantity(spark: SparkSession, data_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    r = read_table(spark, data_dir, "retained_parcels")
    return retained_quantity(r, as_of).select(
        "shipment_id", base_key("base").alias("base_key"), "snapshot_day", "quantity")
