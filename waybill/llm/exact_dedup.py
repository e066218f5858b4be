"""Exact duplicate removal by a tree merge of digest runs.

Every document is reduced to a digest of its whole text. The rows are dealt
into runs by document id, each run is reduced to one entry per digest, and
runs are merged ``fan_in`` at a time, round after round, until one entry per
digest is left: the identifier that stays and the number of copies. A text
that a third of all documents share is therefore reduced by many tasks in
every round and never meets in one of them. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.tables import documents_with_text
from waybill.sources.tables import read_table

# Digest, byte length and an independent 64-bit hash together stand for a text:
# entries merge only where all three agree.
_TEXT_KEY = ["text_sha256", "n_bytes", "witness"]


def digest_runs(docs: DataFrame, runs: int) -> DataFrame:
    """One row per document: its text's key and the run it belongs to."""
    return docs.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.xxhash64("text").alias("witness"),
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int").alias("run"))


def merge_runs(digests: DataFrame, runs: int, fan_in: int, keep: str = "largest") -> DataFrame:
    """Merge the runs in rounds to one row per text: ``keep_id`` and ``group_size``."""
    pick = F.max if keep == "largest" else F.min
    merged = (digests.groupBy("run", *_TEXT_KEY)
              .agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                  .groupBy("run", *_TEXT_KEY)
                  .agg(pick("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return merged.drop("run")


def exact_duplicates(docs: DataFrame, keep: str = "largest", runs: int = 16,
                     fan_in: int = 4) -> DataFrame:
    """For every document, which copy of its text stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are
    equal only when identical, without any normalisation; a null text counts as
    the empty text. Returns ``doc_id``, ``keep_id`` (the ``largest`` or
    ``smallest`` doc_id among equal texts), ``group_size``, ``kept`` and
    ``text_sha256``. An empty table gives an empty result; a row repeated with
    the same doc_id counts twice in ``group_size`` and both rows return.
    """
    digests = digest_runs(documents_with_text(docs), runs)
    groups = merge_runs(digests, runs, fan_in, keep).where("group_size > 1")
    # Only texts with copies take part in the join; it is a plain equi-join, so
    # Spark splits the rows of a text with very many copies over several tasks.
    return (digests.join(groups, _TEXT_KEY, "left")
            .select("doc_id",
                    F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
                    "text_sha256"))


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays (the largest doc_id)."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


#: What :func:`run_exact_duplicates` returns, as SQL.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
