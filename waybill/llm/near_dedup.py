"""Near-duplicate groups by one-permutation MinHash.

Each document is the set of its distinct word shingles. One hash function
places every shingle in one of ``BINS`` bins and the smallest hash of a bin is
its sketch; an empty bin borrows from a filled one that its own probing order
names (optimal densification). Bins are joined into bands, and documents that
agree in a whole band share a bucket. A bucket proposes a star: each member
against the bucket's centre. Two bits of every bin tell most unlike pairs apart
at once; the rest are confirmed on the full shingle sets.

Stars alone can miss a link between two members that are both unlike their
centre. Further rounds therefore look only at buckets that still span several
components, first with other centres. At last the documents in such buckets are
joined on their rarest shingles: two sets that are alike enough always share one
of them, while a passage that many documents quote pairs none of them. Groups of
alike texts are one component long before that, so pairs never grow with the
square of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.tables import documents_with_text, materialise
from waybill.llm.words import LOWER_ASCII, word_encoder
from waybill.sources.tables import read_table

BINS = 512
BAND_ROWS = 8
_STAR_ROUNDS = 3
_SLOT_BITS = 20  # shingles are counted in this many slots (as a power of two) to tell rare ones

_NONE = np.zeros(0, np.int64)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_ODD = np.random.default_rng(11).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_PROBES = np.stack([np.random.default_rng((5, b)).permutation(BINS) for b in range(BINS)])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word (A-Z lower-cased, cut at ASCII white space)."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(LOWER_ASCII), np.uint8)
    blank = _SPACE[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), _ODD[0]))  # modulo 2**64
    letters = data[~blank].astype(np.uint64) + np.uint64(1)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    return _mixed(np.add.reduceat(letters * powers[place], firsts) + lengths.astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A shorter text is one shingle, its whole sequence; one without words has none.
    """
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    if not size:
        return hashes
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        runs += hashes[i:len(hashes) - size + 1 + i] * _ODD[i + 1]
    return np.unique(_mixed(runs))


def band_keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One key per band of the densified one-permutation sketch, and two bits of every bin."""
    bins = (shingles >> np.uint64(55)).astype(np.int64)  # the sorted set is also sorted by bin
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    sketch, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    sketch[bins[first]], filled[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~filled)
    for width in (32, BINS):
        if len(empty):
            tried = filled[_PROBES[empty, :width]]
            found = tried.any(1)
            sketch[empty[found]] = sketch[_PROBES[empty[found], tried[found].argmax(1)]]
            empty = empty[~found]
    bands = sketch.reshape(-1, BAND_ROWS)
    salted = np.arange(len(bands), dtype=np.uint64) + (bands * _ODD[20:20 + BAND_ROWS]).sum(1, dtype=np.uint64)
    bits = np.stack([sketch >> np.uint64(7), sketch >> np.uint64(23)]).astype(np.uint8) & 1
    return _mixed(salted), np.packbits(bits).view(np.int64)


def unlike_bins(x: Column, y: Column) -> Column:
    """In how many bins two documents differ in either bit."""
    half = BINS // 64
    return sum(F.bit_count(x[i].bitwiseXOR(y[i]).bitwiseOR(x[half + i].bitwiseXOR(y[half + i])))
               for i in range(half))


def may_be_alike(x: Column, y: Column, fewer: Column, percent: int) -> Column:
    """False only for pairs whose bits are too unlike for ``percent`` similarity.

    At that similarity three quarters of the differing bins show it; the limit
    lies 4.5 standard deviations above. Sketches of small sets vary more and
    always pass.
    """
    share = .75 * (1 - percent / 100)
    most = math.ceil(BINS * share + 4.5 * math.sqrt(BINS * share * (1 - share)))
    return (fewer < 64) | (unlike_bins(x, y) <= most)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: size and two 64-bit hashes of its shingle set, and its band keys."""
    def sketch(batches: Iterator) -> Iterator:
        import pyarrow as pa
        word_encoder.cache_clear()  # an earlier job may have left its words in this worker's memory
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                s = shingle_set(text, words)
                keys, bits = band_keys(s) if len(s) else (_NONE, _NONE)
                rows.append((len(s), int(s.sum(dtype=np.uint64).view(np.int64)),
                             int(_mixed(s ^ _ODD[40]).sum(dtype=np.uint64).view(np.int64)),
                             keys.view(np.int64), bits))
            types = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>")


def shingle_sets(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """The full shingle sets (packed 64-bit hashes) of the documents whose ``doc_id`` is ``chosen``."""
    def full_sets(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(
                [shingle_set(t, words).tobytes() for t in batch["text"].to_pylist()], pa.binary())],
                ["doc_id", "shingles"])

    return materialise(docs.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "text")
                       .mapInArrow(full_sets, "doc_id long, shingles binary"), "near-dedup-sets")


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """So many of each set's rarest shingles that two sets of ``percent`` similarity share one.

    Returns ``doc_id``, ``shingle`` and its ``place`` in the set's order, from 0. Rare
    means few in the shingle's slot; any order that all sets keep would do, so slots
    may well hold several shingles. Their counts are a table of fixed size."""
    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa
        slots = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            for packed in batch["shingles"]:
                np.add.at(slots, np.frombuffer(packed.as_buffer(), np.uint64) >> np.uint64(64 - _SLOT_BITS), 1)
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(slots[used])], ["slot", "n"])

    counted = (sets.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot")
               .agg(F.sum("n").alias("n")).toArrow())
    frequency = np.zeros(1 << _SLOT_BITS, np.int64)
    frequency[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(frequency)

    def rarest(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            for doc, packed in zip(batch["doc_id"].to_pylist(), batch["shingles"]):
                own = np.frombuffer(packed.as_buffer(), np.uint64)
                size = len(own) - -(-percent * len(own) // 100) + 1
                order = np.argsort(shared.value[own >> np.uint64(64 - _SLOT_BITS)], kind="stable")[:size]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(order), doc)), pa.array(own[order].view(np.int64)),
                     pa.array(np.arange(len(order)))], ["doc_id", "shingle", "place"])

    return sets.mapInArrow(rarest, "doc_id long, shingle long, place long")


def confirmed_links(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach ``percent`` Jaccard similarity."""
    def compare(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            alike = []
            for a, b in zip(batch["set_a"].to_pylist(), batch["set_b"].to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                small, large = sorted((a, b), key=len)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                shared = int((large[at] == small).sum())
                alike.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    sets = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), words)
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long"))


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component`` (its smallest member) of every linked document.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones.
    """
    edges, before = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u"), F.col("m").alias("v")))).alias("e")).select("e.*").where("u != v").distinct())
        edges = materialise(small, "components")
        now = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("doc_id"), F.col("v").alias("component")).distinct())
        before = now


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by at least ``percent`` Jaccard similarity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text, or one without words, has no shingles and is linked with
    nothing. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id that can be reached over links) and ``kept`` (whether the document is
    that one). An empty table gives an empty result; rows repeated with one
    doc_id return as often.
    """
    docs = documents_with_text(docs)
    same_set = ["n_shingles", "set_a", "set_b"]
    sketched = materialise(sketches(docs, words), "near-dedup-sketches")
    classes = materialise(sketched.where("n_shingles > 0").groupBy(same_set).agg(
        F.min(F.struct("doc_id", "bands", "bits")).alias("first")).select(
            *same_set, F.col("first.doc_id").alias("class_id"), "first.bands", "first.bits"), "near-dedup-classes")
    bits = classes.select("class_id", "bits")

    keys = classes.select("class_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = materialise(keys.join(shared.select("bucket"), "bucket"), "near-dedup-buckets")

    links, labels, tested = None, None, None
    for turn in range(_STAR_ROUNDS + 1):
        own = F.coalesce("component", "class_id") if labels is not None else F.col("class_id")
        placed = members if labels is None else members.join(
            labels.withColumnRenamed("doc_id", "class_id"), "class_id", "left")
        placed = placed.select("bucket", "class_id", "n_shingles", own.alias("component"))
        order = F.col("class_id") if turn == 0 else F.xxhash64("class_id", F.lit(turn))
        centres = (placed.groupBy("bucket")
                   .agg(F.min(F.struct(order.alias("o"), "class_id", "n_shingles", "component")).alias("c"),
                        F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low < high").select("bucket", "c"))
        apart = F.expr("component != c.component and class_id != c.class_id") & (
            100 * F.least("n_shingles", "c.n_shingles") >= percent * F.greatest("n_shingles", "c.n_shingles"))
        fewer = F.least("n_shingles", "c.n_shingles")
        pair = [F.least("class_id", "c.class_id").alias("a"), F.greatest("class_id", "c.class_id").alias("b")]
        if turn < _STAR_ROUNDS:
            pairs = placed.join(centres, "bucket").where(apart).select(*pair, fewer.alias("fewer")).distinct()
            pairs = (pairs.join(bits.select(F.col("class_id").alias("a"), F.col("bits").alias("x")), "a")
                     .join(bits.select(F.col("class_id").alias("b"), F.col("bits").alias("y")), "b")
                     .where(may_be_alike(F.col("x"), F.col("y"), F.col("fewer"), percent)).select("a", "b"))
        else:  # what is left: pairs across components that share one of their rarest shingles
            rest = (placed.join(centres.select("bucket"), "bucket")
                    .select(F.col("class_id").alias("doc_id"), "n_shingles", "component").distinct())
            rare = rarest_shingles(shingle_sets(docs, rest, words), percent).join(rest, "doc_id").select(
                "shingle", F.col("doc_id").alias("class_id"), "n_shingles", "component", "place")
            other = rare.select(F.col("shingle").alias("shared"), F.struct("class_id", "n_shingles", "component", "place").alias("c"))
            # Behind the shared shingle there must be enough left of both sets.
            left = F.least(F.col("n_shingles") - F.col("place"), F.col("c.n_shingles") - F.col("c.place"))
            enough = (100 + percent) * left >= percent * (F.col("n_shingles") + F.col("c.n_shingles"))
            pairs = rare.join(other, (F.col("shingle") == F.col("shared")) & (F.col("class_id") < F.col("c.class_id"))
                              & apart & enough).select(*pair).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = materialise(pairs, "near-dedup-pairs")
        if pairs.isEmpty():
            if turn < _STAR_ROUNDS:
                continue
            break
        found = materialise(confirmed_links(pairs, docs, words, percent), "near-dedup-links")
        tested = pairs if tested is None else tested.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        labels = connected_components(links)

    found = classes.select(*same_set, "class_id")
    if labels is not None:
        found = found.join(labels.withColumnRenamed("doc_id", "class_id"), "class_id", "left")
    component = F.coalesce("component", "class_id") if labels is not None else F.col("class_id")
    found = found.select(*same_set, component.alias("component_id"))
    return (sketched.drop("bands", "bits").join(found, same_set, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 percent alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)
