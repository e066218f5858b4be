"""Text quality from weak labels.

Several simple labellers each vote on a text: clean, poor, or no opinion.
Expectation-maximisation over the vote patterns of all texts estimates how
often each labeller is right, without any true label, and turns a pattern into
a probability of being clean. These probabilities teach a linear scorer on
hashed text features, fitted on a bounded sample of ``sample_size`` texts,
which then scores every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.tables import documents_with_text
from waybill.sources.tables import read_table

CLEAN, POOR, NO_VOTE = "c", "p", "-"
_FEATURES = 4096
_FALSE_ALARMS = .002  # most clean texts that any one labeller may call poor
_STEPS = 12  # per measure, as features of the scorer

# Measures of a text, and the values at which its labeller votes clean or poor.
# Between the two it has no opinion.
LABELLERS = {
    "symbol_share": (.03, .10),     # characters that prose rarely uses
    "capital_share": (.25, .50),    # of the letters
    "top_word_share": (.15, .30),   # of the words
    "stutter_share": (.02, .08),    # words equal to the one before
    "repeat_share": (.70, .85),     # words or whole passages said before
    "lone_mark_share": (.05, .20),  # words without letter or digit
    "shout_share": (.05, .20),      # words with two or more exclamation marks
    "long_word_share": (.15, .40),  # words of over 20 bytes
}
_DOUBT = 20  # a share of so many words or letters is only half believed
_MEMORY = 250  # words further back don't count as said before: over longer stretches prose repeats most words

_SYMBOLS = np.isin(np.arange(256), list(b"#$%&*+/<=>@[\\]^_`{|}~"))
_CLASS = np.zeros(256, np.int64)  # byte classes whose triples are the scorer's features
for _i, _group in enumerate((b" \t", b"\n\r", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)),
                             bytes(range(128, 256)), *(bytes([b]) for b in b".,;:!?'\"()-#$%&*+/<=>@[\\]^_`{|}~")), 1):
    _CLASS[list(_group)] = _i


def repeat_share(words: list[bytes]) -> float:
    """Share of the words said before, comparable between texts of any length.

    A word counts if it was said within the last ``_MEMORY`` words. What comes back
    only later shows in the share of passages of eight words said before anywhere
    in the text. The larger of the two counts.
    """
    keys = np.fromiter(map(hash, words), np.int64, len(words))
    order = np.argsort(keys, kind="stable")  # places of one word follow each other
    again = (np.diff(order) <= _MEMORY) & (np.diff(keys[order]) == 0)
    near = again.sum() / max(len(words), 1)
    for step in (1, 2, 4):  # a key comes to stand for eight words, which prose hardly ever says twice
        keys = (keys[:-step] * 0x9E3779B97F4A7C1 ^ keys[:-step] >> 29) + keys[step:]
    return max(near, 1 - len(np.unique(keys)) / len(keys)) if len(keys) else near


def measures(text: str | None) -> list[float]:
    """The measures of :data:`LABELLERS`.

    A share of few words or letters proves little: it is drawn towards the middle
    between the two votes, where a labeller has no opinion, as if ``_DOUBT`` more had
    been seen there. Votes thus come gradually as a text grows.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    data, words = np.frombuffer(raw, np.uint8), raw.split()
    sizes = np.bincount(data, minlength=256)
    capitals, letters = sizes[65:91].sum(), sizes[65:91].sum() + sizes[97:123].sum()
    solid = len(data) - sizes[[9, 10, 11, 12, 13, 32]].sum()
    counts, n = Counter(words), len(words)
    lone = sum(c for w, c in counts.items() if len(w) <= 3 and not w.isalnum() and w[0] < 128
               and not any(b > 127 or chr(b).isalnum() for b in w))
    found = [(sizes[_SYMBOLS].sum(), solid), (capitals, letters), (max(counts.values(), default=0), n),
             (sum(map(eq, words, islice(words, 1, None))), n), (repeat_share(words) * n, n), (lone, n),
             (sum(c for w, c in counts.items() if b"!!" in w), n), (sum(c for w, c in counts.items() if len(w) > 20), n)]
    return [float(part + _DOUBT * (clean + poor) / 2) / (whole + _DOUBT)
            for (part, whole), (clean, poor) in zip(found, LABELLERS.values())]


def votes(values: list[float]) -> str:
    return "".join(CLEAN if v <= clean else POOR if v >= poor else NO_VOTE
                   for v, (clean, poor) in zip(values, LABELLERS.values()))


def estimate_patterns(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability of being clean for each vote pattern, by expectation-maximisation.

    Labellers are taken as independent given the truth. Starts from nine in ten
    texts being clean, clean texts passing nearly every labeller, and poor ones
    failing three in ten, since a text is mostly poor in one way only.
    """
    names = list(patterns)
    sizes = np.array([patterns[p] for p in names], float)
    table = np.array([[{CLEAN: 1., POOR: 0., NO_VOTE: np.nan}[v] for v in p] for p in names])
    voted, said_clean = ~np.isnan(table), np.nan_to_num(table)
    prior, if_clean, if_poor = .9, np.full(table.shape[1], .99), np.full(table.shape[1], .7)
    for _ in range(rounds):
        def likelihood(rate):
            return (voted * np.log(np.where(said_clean == 1, rate, 1 - rate))).sum(1)
        odds = np.log(prior / (1 - prior)) + likelihood(if_clean) - likelihood(if_poor)
        chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        prior = np.clip((sizes @ chance + 1) / (sizes.sum() + 2), .5, .999)
        for rate, own in ((if_clean, sizes * chance), (if_poor, sizes * (1 - chance))):
            # Some votes of prior belief keep the rates away from 0 and 1.
            rate[:] = (own @ (voted * said_clean) + (2 if rate is if_clean else 1)) / (own @ voted + 2.02)
        # Labellers are set to fail a clean text very rarely. Holding the estimate to this keeps
        # kinds of poor text that only one labeller notices from being taken for clean.
        np.clip(if_clean, 1 - _FALSE_ALARMS, .9999, out=if_clean)
    return dict(zip(names, chance.tolist()))


def scorer_features(text: str | None, values: list[float]) -> np.ndarray:
    """Hashed triples of byte classes, and each measure's step."""
    data = _CLASS[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    triples = (data[:-2] * 1600 + data[1:-1] * 40 + data[2:]) if len(data) > 2 else data[:0]
    hashed = np.bincount(triples * 40503 % 65_521 % _FEATURES, minlength=_FEATURES).astype(np.float32)
    hashed /= max(float(np.sqrt((hashed**2).sum())), 1.)
    steps = np.zeros((len(LABELLERS), _STEPS + 1), np.float32)
    for i, (v, (clean, poor)) in enumerate(zip(values, LABELLERS.values())):
        steps[i, min(_STEPS, int(v / (clean + poor) * _STEPS))] = 1
    return np.concatenate([hashed, steps.ravel(), np.ones(1, np.float32)])


def fit_scorer(x: np.ndarray, chance: np.ndarray, rounds: int = 300, l2: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels, by accelerated gradient steps."""
    weights, ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    step = 4 / float((x**2).sum(1).mean())
    for i in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - chance).astype(np.float32) / len(x) + l2 * ahead
        new = ahead - step * slope
        weights, ahead = new, new + i / (i + 3) * (new - weights)
    return weights


def score_quality(docs: DataFrame, sample_size: int = 4000) -> DataFrame:
    """Score every text of ``docs`` by how likely it is clean prose.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``votes`` (one letter per labeller), ``weak_score`` (what the
    votes alone say), ``score`` (the scorer's probability of being clean) and
    ``clean`` (score of at least a half). A null or empty text gets no votes and
    is scored 0. Repeated rows return as often; an empty table gives no rows.
    """
    texts = documents_with_text(docs)

    def vote(batches: Iterator) -> Iterator:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "votes": [votes(measures(t)) for t in batch["text"]]})

    patterns = {r["votes"]: r["count"] for r in texts.mapInPandas(vote, "doc_id long, votes string")
                .groupBy("votes").count().collect()}  # 3 ** len(LABELLERS) at most
    if not patterns:
        return texts.selectExpr("doc_id", "'' votes", "0D weak_score", "0D score", "false clean")
    chances = estimate_patterns(patterns)
    share = min(1., sample_size / sum(patterns.values()))

    def features(batches: Iterator) -> Iterator:
        for batch in batches:
            found = [(measures(t), t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "votes": [votes(m) for m, _ in found],
                                "x": [scorer_features(t, m).tobytes() for m, t in found]})

    sample = (texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
              .mapInPandas(features, "doc_id long, votes string, x binary").toPandas().sort_values("doc_id"))
    if len(sample):
        x = np.stack([np.frombuffer(v, np.float32) for v in sample["x"]])
        weights = fit_scorer(x, sample["votes"].map(chances).to_numpy())
    else:
        weights = np.zeros(1, np.float32)

    def score(batches: Iterator) -> Iterator:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                values = measures(text)
                pattern = votes(values)
                chance = float(1 / (1 + np.exp(-scorer_features(text, values) @ weights))) if text.strip() else 0.
                rows.append((pattern, chances[pattern] if text.strip() else 0., chance, chance >= .5))
            yield pd.DataFrame(rows, columns=["votes", "weak_score", "score", "clean"]).assign(
                doc_id=batch["doc_id"].to_numpy())

    return texts.mapInPandas(score, "doc_id long, votes string, weak_score double, score double, clean boolean")


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_table(spark, data_dir, "documents"))
