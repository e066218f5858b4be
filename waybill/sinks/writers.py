"""Writers: Parquet/CSV tables, per-key extracts, capped chunks, versioned
reports and dated histories.

No writer deletes folders it did not create in the same call: replacing a
partition is done by Spark's dynamic partition overwrite, which only touches
the partitions present in the data being written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", mode: str = "overwrite", sep: str = ",") -> str:
    """Write ``df``; with ``partition_by`` an overwrite replaces only the
    partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        writer = writer.option("header", True).option("sep", sep)
    writer.save(path)
    return path


def read_back(written: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` that ``written`` was saved to, with its columns
    and types. A partitioned write of no rows leaves no file to read a schema
    from, and partition values are text in folder names; naming the schema
    settles both."""
    stored = written.sparkSession.read.schema(written.schema).parquet(path)
    return stored.select(*[f"`{c}`" for c in written.columns])


def write_split(df: DataFrame, flag: str, path: str) -> DataFrame:
    """Write the rows with ``flag`` false (or null) and those with it true to two
    folders, ``<flag>=false`` and ``<flag>=true``, and return both read back.

    Each folder is a filtered pass over ``df``. A single partitioned write would
    first sort every task's rows by the flag, with a whole input split in memory."""
    is_set = F.coalesce(F.col(flag), F.lit(False))
    for value, rows in (("false", df.where(~is_set)), ("true", df.where(is_set))):
        write_table(rows.drop(flag), f"{path}/{flag}={value}")
    return read_back(df, path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None when it does not exist (yet)."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def write_by_key(df: DataFrame, key_col: str, path: str,
                 max_records_per_file: int = 1_000_000) -> DataFrame:
    """One folder per value of ``key_col`` (``key=<value>``).

    Rows are rebalanced by key: with adaptive execution, small keys keep to
    one task (one file per folder) and the partition of a hot key is split
    to the advisory partition size, so a key holding a third of the rows is
    written by many tasks in parallel. Files are capped at
    ``max_records_per_file`` rows. Without adaptive execution a hot key is
    spread over several tasks by a deterministic row hash instead (safe
    under task retries)."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.enabled", "true") == "true":
        clustered = df.hint("rebalance", key_col)
    else:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(8))
        clustered = df.repartition(key_col, spread)
    (clustered.write.mode("overwrite").partitionBy(key_col)
     .option("maxRecordsPerFile", max_records_per_file).parquet(path))
    return read_back(df, path)


def write_chunked(df: DataFrame, path: str, max_rows: int = 1_000_000,
                  manifest_path: str | None = None) -> DataFrame:
    """Split ``df`` into files of exactly ``max_rows`` rows (the last holds
    the rest) and return the manifest ``(chunk, rows)``, also written to
    ``manifest_path`` when given.

    Each row gets a global position from its partition's offset plus its
    index inside the partition: a count per input partition (a table with one
    row per partition) gives the offsets, so there is no global sort and no
    single-task window over the data. ``chunk = position // max_rows + 1``;
    every chunk is written by one task, whose size the cap bounds. File scans
    split deterministically, so recomputed partitions get the same positions.
    The input's partition sizes must not change between evaluations (true
    for file scans, filters and hash shuffles); checkpoint an input that ends
    in a range or round-robin repartition first.
    """
    tagged = df.select("*", F.spark_partition_id().alias("_pid"),
                       F.monotonically_increasing_id().alias("_mid"))
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    positioned = tagged.join(F.broadcast(offsets), "_pid")
    chunk = (F.floor((F.col("_off") + local) / max_rows) + 1).cast("int")
    out = positioned.select(*df.columns, chunk.alias("chunk"))
    out.repartition("chunk").write.mode("overwrite").partitionBy("chunk").parquet(path)
    manifest = (read_back(out, path).groupBy("chunk").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.col("chunk").cast("int").alias("chunk"), "rows"))
    if manifest_path is None:
        return manifest
    write_table(manifest.coalesce(1), manifest_path)
    return read_back(manifest, manifest_path)
