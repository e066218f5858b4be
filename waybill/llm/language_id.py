"""Language identification from character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. A multinomial logistic
regression is trained on them one text at a time with the
follow-the-regularised-leader rule, whose L1 part keeps most weights at zero,
and its confidence is then calibrated with one temperature on texts set aside.
Document frequencies count every training text; the regression itself is
fitted on a bounded sample of ``per_language`` texts of each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.tables import documents_with_text
from waybill.sources.tables import read_table

FEATURES = 1 << 16
UNKNOWN = "und"
_ODD = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams (one to three, case ignored) of a text, and their counts."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    key = np.zeros(len(points), np.uint32)
    for n, odd in enumerate(_ODD):
        key = key[:len(points) - n] * np.uint32(31) + points[n:] * np.uint32(odd)
        counts += np.bincount((key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16),
                              minlength=FEATURES)
    features = np.flatnonzero(counts)
    return features, counts[features]


def _weighted(features: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * rarity[features]
    return values / max(np.sqrt((values**2).sum()), 1e-12)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each hashed n-gram occurs, over all of ``docs``."""
    def count(batches: Iterator) -> Iterator:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[ngram_counts(text)[0]] += 1
        found = np.flatnonzero(total)
        yield pd.DataFrame({"feature": found, "texts": total[found]})

    result = np.zeros(FEATURES)
    counted = (docs.select("text").mapInPandas(count, "feature long, texts long")
               .groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas())  # FEATURES rows at most
    result[counted["feature"]] = counted["texts"]
    return result


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]], classes: int, epochs: int = 4, alpha: float = .5,
        beta: float = 1., l1: float = .02, l2: float = .01) -> np.ndarray:
    """Follow-the-regularised-leader weights (features by classes) of (class, features, values)."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(zs, ns):
        return np.where(np.abs(zs) <= l1, 0., (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(ns)) / alpha + l2))

    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            label, features, values = examples[i]
            own = weights(z[features], n[features])
            chances = _softmax(values @ own)
            chances[label] -= 1
            slope = values[:, None] * chances
            grown = n[features] + slope**2
            z[features] += slope - (np.sqrt(grown) - np.sqrt(n[features])) / alpha * own
            n[features] = grown
    return weights(z, n)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def identify_languages(docs: DataFrame, train: Column, per_language: int = 1000) -> DataFrame:
    """Predict the language of every text, learning where ``train`` holds.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``train`` is a condition
    on its columns (null counts as false). Rows without text or ``lang`` teach
    nothing, and a prediction uses only the text. Returns ``doc_id``,
    ``lang_pred`` and ``score`` (calibrated probability). Texts that are null or
    hold no letter get ``und`` with score 0, as do all when nothing can be
    learned. Repeated rows return as often.
    """
    texts = documents_with_text(docs, keep=["lang", F.coalesce(train, F.lit(False)).alias("train")])
    lessons = texts.where("train and lang is not null and trim(text) != ''")
    sizes = {r["lang"]: r["count"] for r in lessons.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    if not languages:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.).alias("score"))

    known = sum(sizes.values())
    rarity = np.log((1 + known) / (1 + document_frequencies(lessons))) + 1

    def features(batches: Iterator) -> Iterator:
        for batch in batches:
            found = [ngram_counts(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"],
                                "features": [f.astype("<u2").tobytes() for f, _ in found],
                                "counts": [c.astype("<u4").tobytes() for _, c in found]})

    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1., per_language / sizes[lang]))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003
    sample = (lessons.where(drawn).select("doc_id", "text", "lang")
              .mapInPandas(features, "doc_id long, lang string, features binary, counts binary")
              .toPandas().sort_values("doc_id"))
    examples = []
    for lang, f, c in zip(sample["lang"], sample["features"], sample["counts"]):
        f = np.frombuffer(f, "<u2").astype(np.int64)
        examples.append((languages.index(lang), f, _weighted(f, np.frombuffer(c, "<u4"), rarity)))
    aside = examples[::5] if len(examples) >= 50 else []
    weights = fit([e for i, e in enumerate(examples) if i % 5 or not aside], len(languages))

    def loss(temperature: float) -> float:
        return -sum(np.log(max(_softmax(values @ weights[f] / temperature)[label], 1e-12))
                    for label, f, values in aside)

    temperature = min(np.geomspace(.1, 4, 24), key=loss) if aside else 1.
    model = docs.sparkSession.sparkContext.broadcast((weights / temperature, rarity))

    def predict(batches: Iterator) -> Iterator:
        weights, rarity = model.value
        for batch in batches:
            found = []
            for text in batch["text"]:
                if not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.))
                    continue
                f, c = ngram_counts(text)
                chances = _softmax(_weighted(f, c, rarity) @ weights[f])
                found.append((languages[int(chances.argmax())], float(chances.max())))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x for x, _ in found],
                                "score": [x for _, x in found]})

    return texts.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def held_out_fold() -> Column:
    """Whether a document is set aside for testing: a third of them, by checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from two thirds of them."""
    found = identify_languages(read_table(spark, data_dir, "documents"), ~held_out_fold())
    return found.select("doc_id", held_out_fold().alias("held_out"), "lang_pred", "score")
