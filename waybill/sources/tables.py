"""Named Parquet tables in a data folder (``<data_dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "deliveries", "base_registry", "base_day_metrics", "parcel_status", "problem_scans",
    "return_requests", "custody_log", "retained_parcels", "claim_lines", "complaints_log",
    "drop_points", "route_stops", "route_edits", "parcel_tracking", "probe_log", "export_lines",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
