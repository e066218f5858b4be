"""Collocations: phrases whose words stand together far more often than by chance.

Words are numbered by how often they occur. Neighbouring numbers are a cell of
one huge square table, which is cut into tiles. The few tiles where frequent
words meet are counted densely, each pair at its own address; pairs of all other
tiles are sorted and counted as coordinates. Frequent pairs are numbered in turn,
and two such pairs that overlap are a phrase one word longer, found by the same
step over the new numbers, and so on.

Every worker knows the numbers of the ``listed`` most frequent words and phrases.
Others that are frequent go by a 63-bit hash instead, so the tables stay small
and no phrase is lost, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.tables import materialise, with_running_start
from waybill.llm.words import LOWER_ASCII
from waybill.sources.tables import read_table

UNKNOWN_LANGUAGE = "und"
_LONGEST_LISTED = 100  # bytes of a word
_TILE = 1024  # numbers along each side of a tile
_BLOCK = 400_000  # numbers whose pairs are counted together
_BREAK = -1  # no phrase goes on here
_MARK = b"\xff"  # in no UTF-8 text

# A-Z lower-cased, and a mark for each character that ends a piece.
_PIECES = bytes(_MARK[0] if b in b".,;:!?\n\v\f\r" else LOWER_ASCII[b] for b in range(256))


def marked_words(text: bytes) -> list[bytes]:
    """A text's words, with a mark wherever a piece ends."""
    return text.translate(_PIECES).replace(_MARK, b" " + _MARK + b" ").split()


def _hashed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A negative 64-bit number for each pair."""
    x = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x = (x + right.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x165667B19E3779F9)
    return (x ^ (x >> np.uint64(32)) | np.uint64(1 << 63)).view(np.int64)


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each pair: exact for listed numbers, else hashed."""
    keys = left << 31 | right
    other = np.flatnonzero((left | right) < 0)
    keys[other] = _hashed(left[other], right[other])
    return keys


def next_numbers(numbers: np.ndarray, keys: np.ndarray, ids: np.ndarray, complete: bool) -> np.ndarray:
    """Replace each number and its successor by the number of the pair.

    ``keys`` are the listed pairs, sorted, and ``ids`` their numbers. Other pairs
    are infrequent if the list is ``complete``, else they are hashed. Runs of
    breaks, and numbers alone between breaks, are dropped.
    """
    left, right = numbers[:-1], numbers[1:]
    joined = (left != _BREAK) & (right != _BREAK)
    found = np.full(len(left), _BREAK)
    left, right = left[joined], right[joined]
    wanted = _pair_key(left, right)
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    known = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
    found[joined] = np.where(known, ids[at] if len(ids) else _BREAK,
                             _BREAK if complete else _hashed(left, right))
    return without_strays(found)


def without_strays(numbers: np.ndarray) -> np.ndarray:
    """Numbers that have a neighbour, with one break between runs of them."""
    broken = np.concatenate([[True], numbers == _BREAK, [True]])
    alone = broken[:-2] & broken[2:]  # also a break amid breaks
    numbers = numbers[~alone]
    broken = numbers == _BREAK
    return numbers[~(broken & np.concatenate([[True], broken[:-1]]))]


def count_pairs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of neighbours, left and right, and how often each occurs."""
    left, right = numbers[:-1], numbers[1:]
    joined = (left != _BREAK) & (right != _BREAK)
    left, right = left[joined], right[joined]
    parts = []
    listed = (left | right) >= 0
    if listed.any():
        across = int(right[listed].max()) // _TILE + 1
        tile = np.where(listed, left // _TILE * across + right // _TILE, -1)
        sizes = np.bincount(tile[listed]) if tile.max() < 1 << 22 else np.zeros(0, int)
        for dense in np.flatnonzero(sizes >= _TILE * _TILE // 16).tolist():
            own = tile == dense
            cells = np.bincount(left[own] % _TILE * _TILE + right[own] % _TILE, minlength=_TILE * _TILE)
            used = np.flatnonzero(cells)
            parts.append((used // _TILE + dense // across * _TILE, used % _TILE + dense % across * _TILE, cells[used]))
            left, right, tile = left[~own], right[~own], tile[~own]
    _, first, counts = np.unique(_pair_key(left, right), return_index=True, return_counts=True)
    parts.append((left[first], right[first], counts))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _texts(batches: Iterator) -> Iterator[list[tuple[str, bytes]]]:
    """Languages and texts, a few at a time."""
    for batch in batches:
        langs, texts = batch["lang"], batch["text"].cast("binary")
        for first in range(0, batch.num_rows, 200):
            yield list(zip(langs.slice(first, 200).to_pylist(), texts.slice(first, 200).to_pylist()))


def _count_words(docs: DataFrame, min_count: int) -> DataFrame:
    """Frequent words (``lang``, ``word``, ``n``); a row without word has the language's total."""
    def count(batches: Iterator) -> Iterator:
        from collections import Counter

        import pyarrow as pa
        counts: dict[str, Counter] = {}

        def flushed() -> Iterator:
            for lang, own in counts.items():
                own.pop(_MARK, None)
                words = [*own, None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()).cast(pa.string()),
                     pa.array([*own.values(), own.total()], pa.int64())], ["lang", "word", "n"])
            counts.clear()

        for own in _texts(batches):
            for lang, text in own:
                counts.setdefault(lang, Counter()).update(marked_words(text))
            if sum(map(len, counts.values())) > 100_000:
                yield from flushed()
        yield from flushed()

    return (docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word")
            .agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | F.col("word").isNull()))


def _numbered(counted: DataFrame, keys: list[str], listed: int, otherwise, job: str,
              can_list=True) -> tuple[DataFrame, DataFrame, bool]:
    """Add ``id``: the rank by frequency of the ``listed`` first, else the hash ``otherwise``.

    Returns the rows, the listed ones, and whether those are all.
    """
    ranked = with_running_start(counted.withColumns({"rarity": -F.col("n"), "one": F.lit(1).cast("long")}),
                                ["rarity", *keys], "one", job)
    rows = materialise(ranked.withColumn(
        "id", F.when((F.col("start") < listed) & can_list, F.col("start")).otherwise(otherwise))
        .drop("start", "rarity", "one"), job)
    return rows, rows.where("id >= 0"), rows.where("id < 0").isEmpty()


def _number_texts(docs: DataFrame, words: DataFrame, complete: bool) -> DataFrame:
    """Each text as runs of word numbers (``numbers``, packed integers of ``width`` bytes)."""
    import xxhash
    table: dict[str, dict[bytes, int]] = {}
    for batch in words.select("lang", F.col("word").cast("binary").alias("word"), "id").toArrow().to_batches():
        for lang, word, i in zip(*(c.to_pylist() for c in batch.columns)):
            table.setdefault(lang, {})[word] = i
    shared = docs.sparkSession.sparkContext.broadcast(table)

    class Numbers(dict):
        """Word numbers of one language; what is not listed is a break or hashed."""

        def __init__(self, lang: str):
            super().__init__(shared.value.get(lang, {}))
            self[_MARK] = _BREAK
            self._seed = xxhash.xxh64_intdigest(lang.encode(), seed=42)

        def __missing__(self, word: bytes) -> int:
            if complete:
                return _BREAK
            return (xxhash.xxh64_intdigest(word, seed=self._seed) | 1 << 63) - (1 << 64)

    width = np.int32 if complete else np.int64

    def number(batches: Iterator) -> Iterator:
        import pyarrow as pa
        known: dict[str, Numbers] = {}
        for own in _texts(batches):
            packed = []
            for lang, text in own:
                if lang not in known:
                    known[lang] = Numbers(lang)
                words = marked_words(text)
                numbers = without_strays(np.fromiter(map(known[lang].__getitem__, words), np.int64, len(words)))
                if len(numbers):
                    packed.append(numbers.astype(width).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["numbers"])

    return docs.mapInArrow(number, "numbers binary").withColumn("width", F.lit(np.dtype(width).itemsize))


def _count_phrases(texts: DataFrame, tables: list, min_count: int) -> DataFrame:
    """Frequent pairs (``left``, ``right``, ``n``) once all ``tables`` are applied in turn."""
    def blocks(batches: Iterator) -> Iterator[np.ndarray]:
        held, size = [], 0
        for batch in batches:
            for packed, width in zip(batch["numbers"], batch["width"].to_pylist()):
                held += [np.frombuffer(packed.as_buffer(), f"<i{width}"), [_BREAK]]
                size += len(held[-2])
                if size >= _BLOCK:
                    yield np.concatenate(held, dtype=np.int64)
                    held, size = [], 0
        if held:
            yield np.concatenate(held, dtype=np.int64)

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for numbers in blocks(batches):
            for table in tables:
                numbers = next_numbers(numbers, *table.value)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, count_pairs(numbers))), ["left", "right", "n"])

    return (texts.mapInArrow(count, "left long, right long, n long").groupBy("left", "right")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _lookup_table(pairs: DataFrame, complete: bool):
    """The listed pairs for :func:`next_numbers`, on every executor."""
    rows = pairs.select("left", "right", "id").toArrow()
    left, right, ids = (rows[c].to_numpy() for c in ("left", "right", "id"))
    keys = _pair_key(left, right)
    order = np.argsort(keys)
    return pairs.sparkSession.sparkContext.broadcast((keys[order], ids[order], complete))


def mine_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, covered_percent: int = 100,
                 top: int | None = 2000, listed: int = 1 << 20) -> DataFrame:
    """The phrases of each language that occur most often against chance.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A null text
    counts as empty, a null language as ``und``; repeated rows count as often as
    they occur. Words are cut at spaces and tabs, with A-Z lower-cased; phrases
    don't cross punctuation or line ends. Whole texts of any length are read.

    A phrase of 2 to ``max_words`` words that occurs ``min_count`` times or more is
    scored at each cut into two parts, by 1000 times its frequency ``a`` over
    that of a chance meeting of the parts (``l`` and ``r`` times, among ``n`` words),
    rounded down; the lowest score counts, at the earliest such cut. A phrase is
    left out if a frequent longer one covers ``covered_percent`` of its
    occurrences. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score`` of each language's ``top`` phrases (None: all), by score, frequency and
    phrase. Without frequent phrases the result is empty.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                       F.coalesce("text", F.lit("")).alias("text"))
    counted = materialise(_count_words(docs, min_count), "phrase-words")
    totals = counted.where("word is null").select("lang", F.col("n").alias("total"))
    hashed = F.xxhash64("lang", "word").bitwiseOR(F.lit(-1 << 63))
    words, known, complete = _numbered(counted.where("word is not null"), ["lang", "word"], listed, hashed,
                                       "phrase-word-numbers", F.octet_length("word") <= _LONGEST_LISTED)
    texts = materialise(_number_texts(docs, known, complete), "phrase-texts")

    hash_pair = F.pandas_udf(lambda a, b: a.__class__(_hashed(a.to_numpy(), b.to_numpy())), "long")
    phrases = words.select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"),
                           F.array("n").alias("starts"), F.array("n").alias("ends"))
    tables, candidates = [], []
    for size in range(2, max_words + 1):
        pairs = materialise(_count_phrases(texts, tables, min_count), "phrase-counts")
        pairs, known, complete = _numbered(pairs, ["left", "right"], listed, hash_pair("left", "right"),
                                           "phrase-numbers")
        covering = pairs.select(F.explode(F.array("left", "right")).alias("id"), "n").groupBy("id").agg(
            F.max("n").alias("covered"))
        if candidates:
            candidates[-1] = candidates[-1].join(covering, "id", "left").where(
                f"covered is null or 100 * covered < {covered_percent} * a")
        # The first word to the last but one, and the second word to the last.
        first = phrases.select(F.col("id").alias("left"), "lang", "phrase", "starts")
        second = phrases.select(F.col("id").alias("right"), "last", "ends")
        phrases = materialise(pairs.join(first, "left").join(second, "right").select(
            "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last",
            F.concat("starts", F.array("n")).alias("starts"), F.concat("ends", F.array("n")).alias("ends")), "phrases")
        candidates.append(phrases.withColumn("a", F.element_at("starts", -1)))
        if size < max_words:
            tables.append(_lookup_table(known, complete))

    # How often the first k words and the other words occur, for each cut.
    exact = "CAST({} AS DECIMAL(18, 0))".format
    cuts = f"""transform(sequence(1, size(starts) - 1), k -> struct(
        (1000 * {exact('a')} * {exact('total')}) DIV ({exact('starts[k - 1]')} * {exact('ends[size(starts) - k - 1]')})
            AS score, k AS k, starts[k - 1] AS l, ends[size(starts) - k - 1] AS r))"""
    columns = ["id", "lang", "phrase", "starts", "ends", "a"]
    scored = candidates[0].select(columns)
    for longer in candidates[1:]:
        scored = scored.unionByName(longer.select(columns))
    scored = scored.join(totals, "lang").withColumn("cut", F.array_min(F.expr(cuts)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long"))
    return (ranked if top is None else ranked.where(F.col("rank") <= top)).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def run_mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in all documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
