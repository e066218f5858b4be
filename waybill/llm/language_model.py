"""Scoring texts with a context-tree-weighted byte model of the corpus.

A text is read as its words (A-Z lower-cased) with one space between them and
an end sign. Every byte is eight yes-or-no decisions, and every decision is
predicted from the bytes before it: for each context length from none to
``DEPTH`` bytes there is a Krichevsky-Trofimov estimate, and context-tree
weighting mixes them by how well each node has predicted the training texts
against the longer contexts below it. A context never seen in training ends the
path, so predictions always come from contexts with evidence and add up to one.

How the work is spread: texts are cut into chunks of some megabytes. A chunk
asks for the counts and probabilities of each distinct byte string and word in
it just once, in packed requests that are dealt out by context (or word). Each
bucket of requests sums the counts of all chunks, works out its part of the
tree, and answers. Request sizes follow the text, however common a word is.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.tables import documents_with_text, materialise
from waybill.llm.words import words_of
from waybill.sources.tables import read_table

DEPTH = 5  # bytes of context; with the predicted byte they fit one integer
_SUBTREE = 3  # contexts that agree in this many last bytes are weighted together
_END = b"\n"  # no word holds a line feed
_CHUNK_BYTES = 12_000_000
_REQUESTS_PER_BUCKET = 400_000
_LOG2 = math.log(2)


def byte_strings(words: list[bytes]) -> np.ndarray:
    """Each byte of a text with the ``DEPTH`` bytes before it, as one integer.

    The nearest byte is the highest, so strings that sort together share their
    nearest context, and a shorter context is a prefix.
    """
    data = np.frombuffer(_END * DEPTH + b" ".join(words) + _END, np.uint8).astype(np.int64)
    strings = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        strings |= data[DEPTH - back:len(data) - back] << 8 * (DEPTH + 1 - back)
    return strings


def word_key(word: bytes) -> int:
    """A 63-bit key of a word (two words share one with a chance of about 1e-19)."""
    import xxhash
    return xxhash.xxh3_64_intdigest(word) >> 1


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.zeros_like(x)
    for _ in range(6):
        shift += np.log(x)
        x = x + 1
    return (x - .5) * np.log(x) - x + .5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of such a run of decisions under the KT estimator."""
    return (_log_gamma(zeros + .5) + _log_gamma(ones + .5) - _log_gamma(zeros + ones + 1.) - math.log(math.pi))


def _decisions(strings: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits: the node (context and the bits before), and the bit."""
    for i in range(8):
        yield (strings >> 8) << 8 | (1 << i) | ((strings & 255) >> (8 - i)), (strings >> (7 - i)) & 1


def _shorter(nodes: np.ndarray, dropped: int) -> np.ndarray:
    """The nodes of the contexts without their ``dropped`` farthest bytes."""
    return nodes >> 8 * (dropped + 1) << 8 | (nodes & 255)


class TreeLevel:
    """Nodes of one context length: counts, weighted probability and own weight."""

    def __init__(self, nodes, zeros, ones, below=None):
        self.nodes, self.zeros, self.ones = nodes, zeros, ones
        estimate = _estimate(zeros, ones)
        self.log_weighted = estimate if below is None else np.logaddexp(estimate, below) - _LOG2
        self.weight = np.exp(estimate - _LOG2 - self.log_weighted) if below is not None else np.ones(len(nodes))
        self.chance = (zeros + .5) / (zeros + ones + 1.)  # that the next decision is 0

    def parents(self) -> TreeLevel:
        nodes, place = np.unique(_shorter(self.nodes, 1), return_inverse=True)
        add = lambda x: np.bincount(place, x, len(nodes))
        return TreeLevel(nodes, add(self.zeros), add(self.ones), add(self.log_weighted))


def subtree(strings: np.ndarray, counts: np.ndarray, down_to: int = _SUBTREE) -> dict[int, TreeLevel]:
    """Levels from ``DEPTH`` to ``down_to`` of the tree of these counted strings."""
    seen = counts > 0
    parts = list(_decisions(strings[seen]))
    nodes, place = np.unique(np.concatenate([n for n, _ in parts]), return_inverse=True)
    bits, times = np.concatenate([b for _, b in parts]), np.tile(counts[seen], 8)
    levels = {DEPTH: TreeLevel(nodes, np.bincount(place, times * (bits == 0), len(nodes)),
                               np.bincount(place, times * bits, len(nodes)))}
    for depth in range(DEPTH - 1, down_to - 1, -1):
        levels[depth] = levels[depth + 1].parents()
    return levels


def log_chances(strings: np.ndarray, levels: dict[int, TreeLevel]) -> np.ndarray:
    """Natural log probability of each string's last byte after its context."""
    total = np.zeros(len(strings))
    for nodes, bit in _decisions(strings):
        chance, found = np.full(len(strings), .5), np.zeros(len(strings), bool)
        for depth in range(DEPTH, -1, -1):
            level, own = levels[depth], _shorter(nodes, DEPTH - depth)
            if not len(level.nodes):
                continue
            at = np.minimum(np.searchsorted(level.nodes, own), len(level.nodes) - 1)
            hit = level.nodes[at] == own
            weight = np.where(found, level.weight[at], 1.)  # the path's last node stands alone
            chance = np.where(hit, weight * level.chance[at] + (1 - weight) * chance, chance)
            found |= hit
        total += np.log(np.where(bit == 0, chance, 1 - chance))
    return total


class _Lookup:
    """Values of integer keys, found for millions of keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._shift = np.uint64(64 - max(4, (2 * len(keys)).bit_length()))
        size = 1 << (64 - int(self._shift))
        self._keys, self._values, self._mask = np.full(size, -1, np.int64), np.zeros(size), size - 1
        rest, at = np.arange(len(keys)), self._slots(keys)
        while len(rest):
            free = self._keys[at] == -1
            self._keys[at[free]] = keys[rest[free]]
            placed = self._keys[at] == keys[rest]
            self._values[at[placed]] = values[rest[placed]]
            rest, at = rest[~placed], (at[~placed] + 1) & self._mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self._slots(keys)
        missed = np.flatnonzero(self._keys[at] != keys)
        while len(missed):
            at[missed] = (at[missed] + 1) & self._mask
            missed = missed[self._keys[at[missed]] != keys[missed]]
        return self._values[at]


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), len(distinct))


def _bucket_of(keys: np.ndarray, kind: str, buckets: int) -> np.ndarray:
    spread = keys >> 8 * (DEPTH + 1 - _SUBTREE) if kind == "bytes" else keys
    return ((spread.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % buckets


_CHUNK_SCHEMA = "part int, chunk int, kind string, bucket int, keys binary, payload binary"


def _chunk_requests(docs: DataFrame, buckets: int) -> DataFrame:
    """Cut the texts into chunks: one row with a chunk's texts, and its requests.

    A request lists the distinct keys of one kind in one bucket with their
    counts in the chunk's training texts (zero where only others have them).
    """
    def build(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()

        def request(chunk, kind, keys, counts):
            bucket = _bucket_of(keys, kind, buckets)
            order = np.lexsort((keys, bucket))
            keys, counts, bucket = keys[order], counts[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
            return [(part, chunk, kind, int(bucket[a]), _pack_keys(keys[a:b]),
                     _pack_counts(counts[a:b])) for a, b in zip(cuts, cuts[1:])]

        def rows(chunk, held):
            texts = zlib.compress(b"\n".join(b" ".join(words) for _, _, words in held), 1)
            ids = np.array([(doc, train) for doc, train, _ in held], np.int64)
            yield [(part, chunk, "texts", -1, ids.tobytes(), texts)]
            parts, words, other = [], Counter(), set()
            for train in (True, False):
                pending, size = [], 0
                for i, (_, own, tokens) in enumerate(held):
                    if own == train:
                        (words.update if train else other.update)(tokens)
                        pending.append(byte_strings(tokens))
                        size += len(pending[-1])
                    if pending and (size > 2_000_000 or i == len(held) - 1):
                        keys, times = np.unique(np.concatenate(pending), return_counts=True)
                        parts.append((keys, times * train))
                        pending, size = [], 0
            yield request(chunk, "bytes", *_summed(*zip(*parts)))
            words.update(dict.fromkeys(other - words.keys(), 0))
            yield request(chunk, "words", np.fromiter(map(word_key, words), np.int64, len(words)),
                          np.fromiter(words.values(), np.int64, len(words)))

        def chunks():
            held, size, chunk = [], 0, 0
            for batch in batches:
                for doc, train, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "train", "text"))):
                    held.append((doc, train, words_of(text)))
                    size += len(text)
                    if size > _CHUNK_BYTES:
                        yield from rows(chunk, held)
                        held, size, chunk = [], 0, chunk + 1
            if held:
                yield from rows(chunk, held)

        for found in chunks():
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int32(), pa.string(), pa.int32(),
                                                                 pa.binary(), pa.binary()))],
                    ["part", "chunk", "kind", "bucket", "keys", "payload"])

    return docs.mapInArrow(build, _CHUNK_SCHEMA)


def _pack_counts(counts: np.ndarray) -> bytes:
    """Counts as unsigned integers, just wide enough for the largest."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def _counts_of(packed: bytes, keys: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) // keys}")


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte plane by byte plane, so that they compress well."""
    return zlib.compress(np.diff(keys, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _keys_of(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def _bucket_counts(requests: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys = [_keys_of(k) for k in requests["keys"]]
    return _summed(keys, [_counts_of(p, len(k)).astype(np.float64) for k, p in zip(keys, requests["payload"])])


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Score every text of ``docs`` with a model of the texts where ``train`` holds.

    ``docs`` needs ``doc_id`` and ``text``; ``train`` is a condition on its
    columns (null counts as false), other columns are ignored. A null or empty
    text is just the end sign. Returns ``doc_id``, ``trained_on``,
    ``n_tokens`` (words and the end), ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    frequencies), ``score`` (log10 probability under the byte model) and
    ``bits_per_byte`` (its code length). Repeated rows are scored each; with
    no training text every byte costs eight bits.
    """
    texts = documents_with_text(docs, keep=[F.coalesce(train, F.lit(False)).alias("train")])
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A chunk asks for about one key in twelve bytes of its text.
    buckets = max(32, size // 12 // _REQUESTS_PER_BUCKET)
    chunks = materialise(_chunk_requests(texts, buckets), "language-model")
    requests = chunks.where("kind != 'texts'")

    def upper_nodes(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _bucket_counts(group)
        if key[0] == "words":
            return pd.DataFrame({"node": [-1], "zeros": [float((counts > 0).sum())], "ones": [counts.sum()],
                                 "below": [0.]})
        level = subtree(keys, counts)[_SUBTREE]
        nodes, place = np.unique(_shorter(level.nodes, 1), return_inverse=True)
        return pd.DataFrame({"node": nodes, **{n: np.bincount(place, x, len(nodes)) for n, x in (
            ("zeros", level.zeros), ("ones", level.ones), ("below", level.log_weighted))}})

    # Contexts of two bytes at most: the alphabet bounds them, whatever the corpus size.
    top = (requests.groupBy("kind", "bucket")
           .applyInPandas(upper_nodes, "node long, zeros double, ones double, below double")
           .groupBy("node").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"),
                                F.sum("below").alias("below")).toPandas().sort_values("node"))
    words = top[top["node"] == -1]
    # The end sign is one more known token, once in each training text.
    train_docs = texts.where("train").count()
    known_words = int(words["zeros"].sum()) + (train_docs > 0)
    train_tokens = int(words["ones"].sum()) + train_docs
    top = top[top["node"] >= 0]
    level = TreeLevel(*(top[c].to_numpy() for c in ("node", "zeros", "ones", "below")))
    upper = {_SUBTREE - 1: level}
    for depth in range(_SUBTREE - 2, -1, -1):
        upper[depth] = level = level.parents()
    tree_top = docs.sparkSession.sparkContext.broadcast(upper)

    def answer(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        keys, values = _bucket_counts(group)
        pack = _pack_counts
        if key[0] == "bytes":
            values = log_chances(keys, {**subtree(keys, values), **tree_top.value}).astype("<f4")
            pack = np.ndarray.tobytes
        return group.assign(payload=[pack(values[np.searchsorted(keys, _keys_of(k))]) for k in group["keys"]])

    smoothing = math.log10(train_tokens + .5 * (known_words + 1))

    def scores(group: pd.DataFrame) -> pd.DataFrame:
        texts = group[group["kind"] == "texts"].iloc[0]
        lookups = {}
        for kind in ("bytes", "words"):
            own = group[group["kind"] == kind]
            if len(own):
                keys = [_keys_of(k) for k in own["keys"]]
                lookups[kind] = _Lookup(np.concatenate(keys), np.concatenate([
                    np.frombuffer(p, "<f4") if kind == "bytes" else _counts_of(p, len(k)).astype(np.int64)
                    for k, p in zip(keys, own["payload"])]))
        ids = np.frombuffer(texts["keys"], np.int64).reshape(-1, 2)
        split = [t.split() for t in zlib.decompress(texts["payload"]).split(b"\n")]
        vocabulary = list(set().union(*split))
        if vocabulary:
            found = lookups["words"][np.fromiter(map(word_key, vocabulary), np.int64, len(vocabulary))]
            counts = dict(zip(vocabulary, found.tolist()))
        result = []
        for (doc, train), words in zip(ids.tolist(), split):
            seen = np.array([*map(counts.__getitem__, words), train_docs] if words else [train_docs], float)
            strings = byte_strings(words)
            score = lookups["bytes"][strings].sum()
            result.append((doc, bool(train), len(seen), int((seen > 0).sum()), train_tokens,
                           float((np.log10(seen + .5) - smoothing).sum()), score / math.log(10),
                           -score / _LOG2 / len(strings)))
        return pd.DataFrame(result, columns=["doc_id", "trained_on", "n_tokens", "n_known", "train_tokens",
                                             "base_score", "score", "bits_per_byte"])

    answers = requests.groupBy("kind", "bucket").applyInPandas(answer, _CHUNK_SCHEMA)
    return (chunks.where("kind = 'texts'").unionByName(answers).groupBy("part", "chunk")
            .applyInPandas(scores, "doc_id long, trained_on boolean, n_tokens long, n_known long, "
                                   "train_tokens long, base_score double, score double, bits_per_byte double"))


def run_score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, learning from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trained_on")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")
