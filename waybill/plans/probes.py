"""Network probe health from stored probe logs.

Each probe sample records, per host and time, whether a ping answered, one
port and whether it was open, and the measured download and upload speeds.
The health report is one aggregate per host (uptime, mean speeds, alert
counts); alerts are derived from the values themselves (ping failed, speed
under a share of the contracted speed, port open) so that they do not depend
on a free-text column. The latest alerts per host show the text as logged; they
are a top-k with a per-partition limit before the shuffle, so a host with most
of the samples still ships only ``k`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.sources.tables import read_table

# Contracted link speeds, in Mbps.
CONTRACTED_DOWN = 200.0
CONTRACTED_UP = 100.0

# An alert is raised when a speed is under this share of the contracted speed.
LOW_SPEED_SHARE = 0.8


def with_alerts(log: DataFrame, contracted_down: float, contracted_up: float,
                share: float = LOW_SPEED_SHARE) -> DataFrame:
    """Sample rows plus alert flags and the alert text (empty when none)."""
    ping_failed = ~F.coalesce(F.col("ping").cast("boolean"), F.lit(False))
    low_down = F.coalesce(F.col("down_mbps") < share * contracted_down, F.lit(False))
    low_up = F.coalesce(F.col("up_mbps") < share * contracted_up, F.lit(False))
    port_open = F.coalesce(F.col("open").cast("boolean"), F.lit(False))
    text = F.concat(
        F.when(ping_failed, F.lit("ping failed; ")).otherwise(""),
        F.when(low_down, F.format_string("low download (%.2f Mbps); ", F.col("down_mbps")))
        .otherwise(""),
        F.when(low_up, F.format_string("low upload (%.2f Mbps); ", F.col("up_mbps")))
        .otherwise(""),
        F.when(port_open, F.format_string("port %d open; ", F.col("port"))).otherwise(""))
    return log.drop("alert").select("*", ping_failed.alias("ping_failed"), low_down.alias("low_down"),
                      low_up.alias("low_up"), port_open.alias("port_open"),
                      F.trim(text).alias("alert"))


def probe_health(log: DataFrame, contracted_down: float, contracted_up: float,
                 share: float = LOW_SPEED_SHARE) -> DataFrame:
    """Per host: samples, first and last sample time, uptime (share of
    answered pings), mean download and upload, and counts of each alert."""
    a = with_alerts(log, contracted_down, contracted_up, share)
    return a.groupBy("host").agg(
        F.count(F.lit(1)).alias("samples"), F.min("sampled_at").alias("first_at"),
        F.max("sampled_at").alias("last_at"),
        F.avg((~F.col("ping_failed")).cast("double")).alias("uptime"),
        F.avg("down_mbps").alias("mean_down_mbps"), F.avg("up_mbps").alias("mean_up_mbps"),
        F.count_if(F.col("alert") != "").alias("alerts"),
        F.count_if("ping_failed").alias("ping_failures"),
        F.count_if("low_down").alias("low_download"), F.count_if("low_up").alias("low_upload"),
        F.count_if("port_open").alias("open_port"))


def run_probe_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health per host of the probe log; spellings of a host name count as one."""
    log = read_table(spark, data_dir, "probe_log").withColumn("host", F.lower(F.trim("host")))
    return probe_health(log, CONTRACTED_DOWN, CONTRACTED_UP)


#: What :func:`run_probe_health` returns, as SQL.
PROBE_HEALTH_SQL = """
WITH s AS (
  SELECT lower(trim(host)) AS host, sampled_at, down_mbps, up_mbps, coalesce(ping, 0) = 0 AS ping_failed,
         coalesce(down_mbps < 160, false) AS low_down, coalesce(up_mbps < 80, false) AS low_up,
         coalesce(open, 0) = 1 AS port_open
  FROM probe_log)
SELECT host, count(*) AS samples, min(sampled_at) AS first_at, max(sampled_at) AS last_at,
       avg(CASE WHEN ping_failed THEN 0.0 ELSE 1.0 END) AS uptime,
       avg(down_mbps) AS mean_down_mbps, avg(up_mbps) AS mean_up_mbps,
       count(*) FILTER (WHERE ping_failed OR low_down OR low_up OR port_open) AS alerts,
       count(*) FILTER (WHERE ping_failed) AS ping_failures, count(*) FILTER (WHERE low_down) AS low_download,
       count(*) FILTER (WHERE low_up) AS low_upload, count(*) FILTER (WHERE port_open) AS open_port
FROM s GROUP BY host
"""


def recent_alerts(log: DataFrame, n: int = 5) -> DataFrame:
    """The latest ``n`` samples per host whose logged alert text is not blank.

    Among equal times the higher port comes first, then the smaller text;
    repeated rows each take a place. Spark plans ``row_number() <= n`` with a
    partial group limit before the shuffle (``WindowGroupLimit``), so a host
    holding most of the samples still sends at most ``n`` rows per map task."""
    alerting = log.where(F.col("alert").rlike(r"\S")).withColumn("host", F.lower(F.trim("host")))
    latest = Window.partitionBy("host").orderBy(F.desc("sampled_at"), F.desc("port"), "alert")
    return (alerting.withColumn("rank", F.row_number().over(latest)).where(F.col("rank") <= n)
            .select("host", "rank", "sampled_at", "port", "alert"))


def run_probe_recent_alerts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return recent_alerts(read_table(spark, data_dir, "probe_log"), n)


#: What :func:`run_probe_recent_alerts` returns by default, as SQL.
PROBE_RECENT_ALERTS_SQL = r"""
SELECT lower(trim(host)) AS host,
       row_number() OVER (PARTITION BY lower(trim(host)) ORDER BY sampled_at DESC, port DESC, alert) AS rank,
       sampled_at, port, alert
FROM probe_log WHERE regexp_matches(alert, '[^ \t\n\r\f\v]')
QUALIFY rank <= 5
"""


def port_timeline(log: DataFrame, unit: str = "hour") -> DataFrame:
    """Share of samples that found the port open, per time bucket (named
    ``unit``) and port, over all hosts. Samples without an answer are left out."""
    return (log.where(F.col("open").isNotNull())
            .groupBy(F.date_trunc(unit, "sampled_at").cast("timestamp_ntz").alias(unit), "port")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.count_if(F.col("open").cast("boolean")).alias("open_samples"))
            .withColumn("open_share", F.col("open_samples") / F.col("samples")))


def run_port_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return port_timeline(read_table(spark, data_dir, "probe_log"))


#: What :func:`run_port_timeline` returns, as SQL.
PORT_TIMELINE_SQL = """
SELECT date_trunc('hour', sampled_at) AS hour, port, count(*) AS samples,
       count(*) FILTER (WHERE open = 1) AS open_samples, count(*) FILTER (WHERE open = 1) / count(*) AS open_share
FROM probe_log WHERE open IS NOT NULL GROUP BY 1, 2
"""
