"""Collocations against plain counting, on random texts made up here."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from waybill.llm.phrases import count_pairs, mine_phrases


def plain_phrases(rows, min_count, covered_percent, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[i:i + k])] += 1
    result = []
    for lang, own in counts.items():
        frequent = {p: n for p, n in own.items() if len(p) > 1 and n >= min_count}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * n >= covered_percent * a and
                   any(q[i:i + len(p)] == p for i in range(len(q))) for q, n in frequent.items()):
                continue
            score, _, left, right = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                        for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["the", "The", "of", "é", "Été", "new", "york", "x" * 150, "東京", "a-b", "\x1c", "'s"] + [f"w{i}" for i in range(20)]
    ends = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", " new york city hall of "]
    texts = ["".join(draw.choice(words[:draw.choice([6, 12, 32])]) + draw.choice(ends) for _ in range(draw.randrange(120)))
             for _ in range(300)]
    return [(draw.choice(["en", "fr", None, "und"]), t) for t in texts] + [("en", None), ("de", ""), ("en", ". ,")] + [
        ("en", "over and over again " * 2000)]


# With few listed numbers, nearly all words and phrases go by their hashes.
@pytest.mark.parametrize("listed, covered_percent, top", [(1 << 20, 100, 2000), (7, 60, 40), (0, 100, None)])
def test_phrases_equal_plain_counts(spark, rows, listed, covered_percent, top):
    docs = spark.createDataFrame([(*r, "apart", 1) for r in rows], "lang string, text string, word string, n int").repartition(3)
    found = mine_phrases(docs, min_count=8, covered_percent=covered_percent, top=top, listed=listed)
    want = plain_phrases(rows, 8, covered_percent, top)
    assert len(want) > 20
    assert sorted(tuple(r) for r in found.collect()) == want


def test_nothing_frequent(spark):
    docs = spark.createDataFrame([("en", "once only"), (None, None)], "lang string, text string")
    assert mine_phrases(docs).isEmpty()
    assert mine_phrases(docs.limit(0)).isEmpty()


def test_dense_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(5)
    numbers = np.minimum(draw.zipf(1.3, 400_000), 5000) - 1
    numbers[draw.random(400_000) < .1] = -1
    want = Counter(p for p in zip(numbers[:-1].tolist(), numbers[1:].tolist()) if min(p) >= 0)
    left, right, n = count_pairs(numbers)
    assert dict(zip(zip(left.tolist(), right.tolist()), n.tolist())) == want and len(n) == len(want)
