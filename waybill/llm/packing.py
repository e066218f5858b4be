"""Packing documents into fixed-length training sequences along a Hilbert curve.

Each document becomes a hashed vector of its tokens, projected to a few
dimensions. Its place on a Hilbert curve through that space orders the
documents, so neighbours on the curve have similar vocabulary and share
sequences. The tokens are then laid end to end in that order and cut every
``sequence_length`` ids. What is left at the very end is cut into sequences
whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.tables import documents_with_text, materialise, with_running_start
from waybill.llm.words import word_encoder
from waybill.sources.tables import read_table

_DIMENSIONS = 3
_BITS = 12  # per dimension of the curve
_HASHED_WIDTH = 4096


def hilbert_key(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Position on the Hilbert curve of integer points (rows) in [0, 2**bits)."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the curve's rotations and reflections, coarse to fine
        low = q - 1
        for i in range(dims):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def encoded_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Ids of every document with its end id, and its projected hashed vector."""
    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], encoder.dtype).tobytes()
        projection = np.random.default_rng(7).standard_normal((_HASHED_WIDTH, _DIMENSIONS))
        for batch in batches:
            packed = [ids + end for ids in encoder.packed(batch["text"].to_pylist())]
            vectors = np.empty((len(packed), _DIMENSIONS))
            for i, ids in enumerate(packed):
                present = np.bincount(np.frombuffer(ids, encoder.dtype) % _HASHED_WIDTH,
                                      minlength=_HASHED_WIDTH) > 0
                vectors[i] = projection[present].sum(0) / np.sqrt(present.sum())
            yield pa.RecordBatch.from_pydict({
                "row_id": batch["row_id"], "doc_id": batch["doc_id"],
                "ids": pa.array(packed, pa.binary()),
                "n_tokens": pa.array([len(x) // encoder.dtype.itemsize for x in packed], pa.int64()),
                **{f"x{d}": vectors[:, d] for d in range(_DIMENSIONS)}})

    numbered = documents_with_text(docs).withColumn("row_id", F.monotonically_increasing_id())
    return numbered.select("row_id", "doc_id", "text").mapInArrow(
        encode, "row_id long, doc_id long, ids binary, n_tokens long, "
                + ", ".join(f"x{d} double" for d in range(_DIMENSIONS)))


def curve_order(encoded: DataFrame) -> DataFrame:
    """``row_id``, ``n_tokens`` and the document's ``curve_key``."""
    axes = [f"x{d}" for d in range(_DIMENSIONS)]
    scale = encoded.agg(*[f(a).alias(f"{f.__name__}_{a}") for a in axes
                          for f in (F.avg, F.stddev_pop)]).first()
    means = [scale[f"avg_{a}"] or 0.0 for a in axes]
    spreads = [scale[f"stddev_pop_{a}"] or 1.0 for a in axes]

    @F.pandas_udf("long")
    def key(x0, x1, x2):
        z = (np.column_stack([x0, x1, x2]) - means) / spreads
        return pd.Series(
            hilbert_key(((np.tanh(z / 2) + 1) / 2 * (2**_BITS - 1)).astype(np.int64)))

    return encoded.select("row_id", "n_tokens", key(*axes).alias("curve_key"))


def sequence_bounds(first: int, last: int, total: int, sequence_length: int) -> list[tuple]:
    """Cuts of the ids ``first`` to ``last`` (exclusive) of ``total`` laid end to end.

    Returns (position, length, sequence, offset) per piece.
    """
    full = total // sequence_length
    pieces, at = [], first
    while at < last:
        if at < full * sequence_length:
            sequence, offset = divmod(at, sequence_length)
            end = (sequence + 1) * sequence_length
        else:  # the rest, as sequences of decreasing powers of two
            sequence, begin, rest = full, full * sequence_length, total % sequence_length
            while True:
                size = 1 << (rest.bit_length() - 1)
                if at < begin + size:
                    break
                sequence, begin, rest = sequence + 1, begin + size, rest - size
            offset, end = at - begin, begin + size
        end = min(end, last)
        pieces.append((at, end - at, sequence, offset))
        at = end
    return pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_length: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Pack every document's ids into sequences; one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is a document of just the end id. Documents longer than a
    sequence are cut, and every id lies in exactly one piece. Returns
    ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset``. Rows repeated with one doc_id are packed once each; an empty
    table gives no pieces.
    """
    encoded = materialise(encoded_documents(docs, tokenizer_file, end_id), "packing-ids")
    placed = with_running_start(curve_order(encoded), ["curve_key", "row_id"], "n_tokens",
                                "packing-order")
    total = encoded.agg(F.sum("n_tokens")).first()[0] or 0

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            rows = []
            for doc, ids, n, first in zip(*(batch[c].to_pylist() for c in
                                            ("doc_id", "ids", "n_tokens", "position"))):
                ids = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4")
                rows += [(doc, at - first, length, ids[at - first:at - first + length].tobytes(),
                          n, sequence, offset) for at, length, sequence, offset
                         in sequence_bounds(first, first + n, total, sequence_length)]
            columns = list(zip(*rows)) or [()] * 7
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return (encoded.select("row_id", "doc_id", "ids", "n_tokens")
            .join(placed.select("row_id", F.col("start").alias("position")), "row_id")
            .mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long"))


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, with a checksum per piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
