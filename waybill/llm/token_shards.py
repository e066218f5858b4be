"""Token ids stored as wavelet matrices, one per shard.

A wavelet matrix keeps a sequence of ids as one bit-plane per bit of an id,
each plane in the stable order left by the planes above. With a count of ones
per block it answers, without decoding the shard, which id stands at a place
(``access``), how often an id occurs before a place (``rank``) and where its
k-th occurrence is (``select``).

A shard is one row of a compressed Parquet file: its documents' ids and
lengths, its planes and their block counts. Spark's writer commits the files,
so they can lie in any store and a lost executor leaves no half-written shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.tables import documents_with_text
from waybill.llm.words import word_encoder
from waybill.session import run_dir
from waybill.sources.tables import read_table

_BLOCK = 512  # bits between stored counts of ones
_SENT_SHARDS = 250_000  # starts of up to so many shards (a few MB) go to every executor

SHARD_SCHEMA = ("part int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, "
                "planes array<binary>, block_ones array<binary>")


class WaveletMatrix:
    """A sequence of non-negative integers as bit-planes with rank support."""

    def __init__(self, length: int, planes: list[bytes], block_ones: list[bytes]):
        self.length = length
        self.planes = planes
        self.block_ones = block_ones
        self._bytes = [np.frombuffer(p, np.uint8) for p in planes]
        self._blocks = [np.frombuffer(b, "<u4") for b in block_ones]
        self._zeros = [length - int(b[-1]) for b in self._blocks]

    @classmethod
    def of(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, blocks, x = [], [], ids
        for b in range(bits - 1, -1, -1):
            ones = (x >> b) & 1 != 0
            plane = np.packbits(ones)
            counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), _BLOCK // 8),
                                     dtype=np.int64) if len(plane) else np.zeros(0, np.int64)
            planes.append(plane.tobytes())
            blocks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            x = np.concatenate([x.compress(~ones), x.compress(ones)])
        return cls(len(ids), planes, blocks)

    def ids(self) -> np.ndarray:
        """The whole sequence, decoded plane by plane from the lowest bit up."""
        values = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self._bytes[level], count=self.length).view(bool)
            above, zeros = np.empty_like(values), self._zeros[level]
            above[np.flatnonzero(~ones)] = values[:zeros]
            above[np.flatnonzero(ones)] = values[zeros:] | values.dtype.type(1 << (len(self.planes) - 1 - level))
            values = above
        return values

    def _ones_before(self, level: int, place: int) -> int:
        block = place // _BLOCK
        first, end = block * _BLOCK // 8, place // 8
        count = int(self._blocks[level][block]) + int(np.bitwise_count(self._bytes[level][first:end]).sum())
        if place % 8:
            count += int(self._bytes[level][end] >> (8 - place % 8)).bit_count()
        return count

    def access(self, place: int) -> int:
        value = 0
        for level in range(len(self.planes)):
            bit = int(self._bytes[level][place // 8] >> (7 - place % 8)) & 1
            ones = self._ones_before(level, place)
            place = self._zeros[level] + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range_of(self, value: int, place: int) -> tuple[int, int]:
        first, end = 0, place
        for level in range(len(self.planes)):
            low, high = self._ones_before(level, first), self._ones_before(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                first, end = self._zeros[level] + low, self._zeros[level] + high
            else:
                first, end = first - low, end - high
        return first, end

    def rank(self, value: int, place: int) -> int:
        """Occurrences of ``value`` before ``place``."""
        if value >> len(self.planes):
            return 0
        first, end = self._range_of(value, place)
        return end - first

    def select(self, value: int, k: int) -> int:
        """Place of the occurrence number ``k`` (from 0) of ``value``; -1 if there are fewer."""
        if self.rank(value, self.length) <= k:
            return -1
        low, high = 0, self.length
        while low < high:  # the first place with more than k occurrences before its end
            middle = (low + high) // 2
            if self.rank(value, middle + 1) > k:
                high = middle
            else:
                low = middle + 1
        return low


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                       shard_tokens: int = 1 << 20) -> None:
    """Encode every document and write its ids, in ascending doc_id order, to ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is a document of just the end id. A shard is closed at the first
    document end beyond ``shard_tokens`` ids, so a document never spans two.
    An empty table writes an empty file set.
    """
    def build(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext
        encoder, part = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        bits = 8 * encoder.dtype.itemsize
        end = np.array([end_id], encoder.dtype).tobytes()
        doc_ids, packed, held, shard = [], [], 0, 0

        def closed() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.frombuffer(b"".join(packed), encoder.dtype), bits)
            row = {"part": part, "shard": shard, "n_tokens": matrix.length, "doc_ids": doc_ids,
                   "lengths": [len(p) // encoder.dtype.itemsize for p in packed],
                   "planes": matrix.planes, "block_ones": matrix.block_ones}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                ("planes", pa.list_(pa.binary())), ("block_ones", pa.list_(pa.binary()))]))

        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.packed(batch["text"].to_pylist())):
                doc_ids.append(doc)
                packed.append(ids + end)
                held += len(packed[-1])
                if held >= shard_tokens * encoder.dtype.itemsize:
                    yield closed()
                    doc_ids, packed, held, shard = [], [], 0, shard + 1
        if packed:
            yield closed()

    (documents_with_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(build, SHARD_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Decode the shards: per document ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def decode(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            for row in range(batch.num_rows):
                part, shard, length, docs, lengths, planes, ones = (c[row].as_py() for c in batch.columns)
                ids = WaveletMatrix(length, planes, ones).ids()
                ends = np.cumsum(lengths)
                for low in range(0, len(docs), 1000):  # a few MB of ids at a time
                    own = slice(low, low + 1000)
                    starts = ends[own] - lengths[own]
                    yield pa.RecordBatch.from_pydict({
                        "part": np.full(len(starts), part, np.int32),
                        "shard": np.full(len(starts), shard, np.int32),
                        "doc_id": docs[own], "first": starts, "n_tokens": lengths[own],
                        "ids": pa.array([ids[a:b].astype("<u4").tobytes()
                                         for a, b in zip(starts, ends[own])], pa.binary())})

    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    few = shards.count() <= _SENT_SHARDS
    starts = shards.select("part", "shard",  # one row per shard of millions of ids
                           F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shift"))
    return (shards.mapInArrow(decode, "part int, shard int, doc_id long, first long, n_tokens long, "
                                      "ids binary")
            .join(F.broadcast(starts) if few else starts, ["part", "shard"])
            .select("doc_id", (F.col("first") + F.col("shift")).alias("start"), "n_tokens", "ids"))


def run_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, read them back, and return a checksum per document."""
    path = run_dir(spark, "token-shards")
    write_token_shards(read_table(spark, data_dir, "documents"), path,
                       os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_shards(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
