"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns the ones it
keeps, with the columns of ``documents``; the last returns packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.exact_dedup import exact_duplicates
from waybill.llm.language_id import UNKNOWN, identify_languages
from waybill.llm.near_dedup import near_duplicates
from waybill.llm.packing import pack_documents
from waybill.llm.quality import score_quality
from waybill.llm.tables import materialise, short_batches
from waybill.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those whose language is a toss-up."""
    short_batches(spark)
    found = identify_languages(docs, F.lit(True))
    return _without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < .5)))


def keep_clean_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are more likely junk than prose."""
    short_batches(spark)
    return _without(docs, score_quality(docs).where("not clean"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every set of identical texts."""
    return _without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    short_batches(spark)
    return _without(docs, near_duplicates(docs, words=5, percent=80).where("not kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 token ids."""
    short_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_clean_texts),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading after each."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
