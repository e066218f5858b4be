"""Incremental refresh with Structured Streaming.

New export files are read as a file stream; a stateful streaming aggregation
keeps the running totals per key in the checkpointed state store, and each
micro-batch's updated keys are merged by ``foreachBatch`` into a current
table partitioned by month. A batch rewrites only the month partitions it
touches (dynamic partition overwrite), and the newest batch wins per key.
Update-mode rows carry the full running totals, so a replayed batch (after a
failure between the write and the commit) writes the same values again, and
the table stays one row per key however many batches have run.

The key space (days x bases) is bounded, so the state needs no watermark and
late files are always counted, which keeps the result equal to a batch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.flags import excluded_shift, on_time
from waybill.functions.keys import base_key


def _is_single_file(spark: SparkSession, source: str) -> bool:
    """True when ``source`` names one file rather than a folder or glob: a
    ``binaryFile`` listing of it (contents not read) is that file itself."""
    if any(ch in source for ch in "*?["):
        return False
    # A last path part without a dot names a folder of exports: no listing.
    if "." not in source.rstrip("/").rsplit("/", 1)[-1]:
        return False
    listed = spark.read.format("binaryFile").load(source).select("path").limit(2).collect()
    name = source.rstrip("/").split(":", 1)[-1]
    return len(listed) == 1 and listed[0]["path"].endswith(name)


def stream_files(spark: SparkSession, source: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source``: a folder (or glob) of export
    files, or a single file, which is watched through its folder with a
    file-name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _merge_updates(table_path: str, keys: list[str], day_col: str):
    """A ``foreachBatch`` function merging a batch of updated keys into the
    current table at ``table_path``, partitioned by the month of ``day_col``
    (a batch of exports touches one or two months, and a month folder holds
    at most one row per day and base)."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        from waybill.session import cut_lineage
        from waybill.sinks.writers import write_table
        spark = batch.sparkSession
        updates = batch.select("*", F.lit(batch_id).cast("long").alias("batch_id"),
                               F.trunc(day_col, "month").alias("month"))
        try:
            existing = spark.read.parquet(table_path)
        except Exception as exc:  # no table yet: the batch is the table
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc) \
                    and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            write_table(updates.repartition("month"), table_path, partition_by=["month"])
            return
        # The batch rows (one per updated key) are used twice below.
        updates = updates.persist()
        try:
            # Distinct months of one batch: bounded by the calendar, not the data.
            months = updates.select("month").distinct()
            # The partition value's type comes from discovery; fix it to a date.
            existing = existing.withColumn("month", F.col("month").cast("date"))
            touched = existing.join(F.broadcast(months), "month", "left_semi")
            values = [c for c in updates.columns if c not in keys and c != "month"]
            newest = F.max_by(F.struct(*values), "batch_id")
            current = (touched.unionByName(updates).repartition("month")
                       .groupBy("month", *keys).agg(newest.alias("_v"))
                       .select(*keys, *[F.col("_v." + v).alias(v) for v in values], "month"))
            # The rows are read from the partitions about to be replaced: cut
            # the lineage before overwriting them.
            write_table(cut_lineage(current), table_path, partition_by=["month"])
        finally:
            updates.unpersist()
    return merge


def read_current(spark: SparkSession, table_path: str, keys: list[str],
                 values: list[str]) -> DataFrame:
    """The current table: one row per key, with the batch that last set it."""
    return spark.read.parquet(table_path).select(*keys, *values)


def start_upsert_stream(aggregated: DataFrame, checkpoint: str, table_path: str,
                        keys: list[str], day_col: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate into a current table with a checkpoint."""
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_merge_updates(table_path, keys, day_col)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- daily SLA

def daily_sla_counts(stream: DataFrame) -> DataFrame:
    """Running total and on-time rows per (due_date, base key), excluded
    shift left out; every input row counts, repeats included."""
    d = stream.where(~excluded_shift("shift")).select(
        "due_date", base_key("base").alias("base_key"), on_time("on_time_flag").alias("ot"))
    return d.groupBy("due_date", "base_key").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("ot").alias("on_time"))


def refresh_daily_sla(spark: SparkSession, source: str, schema, checkpoint: str, table_path: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume) the incremental daily base SLA refresh over the
    Parquet export files under ``source``, into the current table at
    ``table_path`` (partitioned by due month)."""
    stream = stream_files(spark, source, schema, max_files_per_trigger)
    return start_upsert_stream(daily_sla_counts(stream), checkpoint, table_path,
                               ["due_date", "base_key"], "due_date")


def daily_sla_table(spark: SparkSession, table_path: str) -> DataFrame:
    cur = read_current(spark, table_path, ["due_date", "base_key"], ["total", "on_time"])
    return cur.select("due_date", "base_key", "total", "on_time",
                      (F.col("on_time") / F.col("total")).alias("sla"))


def run_incremental_delivery_refresh(spark: SparkSession, data_dir: str,
                                     state_dir: str | None = None) -> DataFrame:
    """Process every delivery export not yet seen (checkpointed), then return
    the current daily base SLA table."""
    from waybill.session import run_dir
    from waybill.sources.tables import read_table, table_path
    state = state_dir or run_dir(spark, "incremental_delivery_refresh")
    schema = read_table(spark, data_dir, "deliveries").schema
    query = refresh_daily_sla(spark, table_path(data_dir, "deliveries"), schema,
                              f"{state}/checkpoint", f"{state}/current")
    query.awaitTermination()
    return daily_sla_table(spark, f"{state}/current")


# ---------------------------------------------------------------- retained

def retained_counts(stream: DataFrame) -> DataFrame:
    """Running parcel count per (snapshot_day, base key)."""
    return stream.groupBy("snapshot_day", base_key("base").alias("base_key")).agg(
        F.count(F.lit(1)).alias("parcels"))


def refresh_retained_counts(spark: SparkSession, source: str, schema, checkpoint: str,
                            table_path: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = stream_files(spark, source, schema, max_files_per_trigger)
    return start_upsert_stream(retained_counts(stream), checkpoint, table_path,
                               ["snapshot_day", "base_key"], "snapshot_day")


def day_over_day(counts: DataFrame) -> DataFrame:
    """Per day present in ``counts`` and every base key present that day or
    the calendar day before: parcels, previous day's parcels (0 when none)
    and the change. Works on the small per-(day, base) table."""
    prev = counts.select(F.date_add("snapshot_day", 1).alias("snapshot_day"),
                         F.col("base_key").alias("prev_key"), F.col("parcels").alias("previous"))
    cur = counts.select("snapshot_day", "base_key", "parcels")
    joined = cur.join(prev, (cur["snapshot_day"] == prev["snapshot_day"])
                      & cur["base_key"].eqNullSafe(prev["prev_key"]), "full")
    out = joined.select(
        F.coalesce(cur["snapshot_day"], prev["snapshot_day"]).alias("snapshot_day"),
        F.when(cur["snapshot_day"].isNotNull(), cur["base_key"]).otherwise(prev["prev_key"])
        .alias("base_key"),
        F.coalesce("parcels", F.lit(0)).cast("long").alias("parcels"),
        F.coalesce("previous", F.lit(0)).cast("long").alias("previous"))
    # Distinct snapshot days: bounded by the calendar, not the data.
    days = counts.select("snapshot_day").distinct()
    return (out.join(F.broadcast(days), "snapshot_day", "left_semi")
            .withColumn("delta", F.col("parcels") - F.col("previous")))


def run_retained_stream_diff(spark: SparkSession, data_dir: str,
                             state_dir: str | None = None) -> DataFrame:
    """Process retained snapshots not yet seen, then return the day-over-day
    change per base."""
    from waybill.session import run_dir
    from waybill.sources.tables import read_table, table_path
    state = state_dir or run_dir(spark, "retained_stream_diff")
    schema = read_table(spark, data_dir, "retained_parcels").schema
    query = refresh_retained_counts(spark, table_path(data_dir, "retained_parcels"), schema,
                                    f"{state}/checkpoint", f"{state}/current")
    query.awaitTermination()
    counts = read_current(spark, f"{state}/current", ["snapshot_day", "base_key"], ["parcels"])
    return day_over_day(counts)


def _reference_sql():
    """Batch statements of what the two refresh jobs return."""
    from waybill.plans import sqlparts as q
    daily = f"""
SELECT due_date, base_key, total, on_time, on_time / total AS sla FROM (
  SELECT due_date, {q.bk('base')} AS base_key, count(*) AS total,
         count(*) FILTER (WHERE {q.on_time()}) AS on_time
  FROM deliveries WHERE {q.kept_shift()} GROUP BY 1, 2)
"""
    retained = f"""
WITH c AS (SELECT snapshot_day, {q.bk('base')} AS base_key, count(*) AS parcels FROM retained_parcels GROUP BY 1, 2),
p AS (SELECT CAST(snapshot_day + INTERVAL 1 DAY AS DATE) AS snapshot_day, base_key, parcels AS previous FROM c),
j AS (SELECT coalesce(c.snapshot_day, p.snapshot_day) AS snapshot_day,
             CASE WHEN c.snapshot_day IS NOT NULL THEN c.base_key ELSE p.base_key END AS base_key,
             coalesce(parcels, 0) AS parcels, coalesce(previous, 0) AS previous
      FROM c FULL JOIN p ON c.snapshot_day = p.snapshot_day AND c.base_key IS NOT DISTINCT FROM p.base_key)
SELECT snapshot_day, base_key, parcels, previous, parcels - previous AS delta FROM j
WHERE snapshot_day IN (SELECT snapshot_day FROM c)
"""
    return daily, retained


INCREMENTAL_DELIVERY_REFRESH_SQL, RETAINED_STREAM_DIFF_SQL = _reference_sql()
