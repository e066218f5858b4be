"""Byte-pair encoding of whole texts, and decoding, with a public byte-level vocabulary.

A text is split into words by the vocabulary's pattern, and each distinct word
is merged by itself. A short word is one row of two arrays: the ids between its
part boundaries, and the rank of the merge across each boundary. Again and again
the row's smallest rank is found, that boundary is deleted, and the ranks beside
it are looked up anew, until no merge is left. All words of a batch do this in
step, so the scans are a few array operations. Long words, where rescanning
would cost the square of the length, keep their open merges in a heap.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.tables import documents_with_text
from waybill.llm.words import in_blocks
from waybill.sources.tables import read_table

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NO_MERGE = np.iinfo(np.int32).max
_SHORT_WORD = 64  # bytes


@functools.cache
def _splitters() -> tuple:
    """The split pattern, a pattern of letters and digits that are newer than the
    vocabulary's Unicode tables, and the split pattern that takes those for signs."""
    import regex
    ranges, last = [], None
    for match in regex.finditer(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))):
        if unicodedata.category(match[0]) == "Cn":
            if last == ord(match[0]) - 1:
                ranges[-1][1] = match[0]
            else:
                ranges.append([match[0], match[0]])
            last = ord(match[0])
    newer = "".join(f"{a}-{b}" for a, b in ranges) or "\\x00--\\x00"
    known = {name: rf"[\p{{{name}}}--[{newer}]]" for name in "LN"}
    exact = _SPLIT.replace(r"\p{L}+", known["L"] + "+").replace(r"\p{N}+", known["N"] + "+").replace(
        r"\s\p{L}\p{N}", rf"\s{known['L']}{known['N']}")
    return regex.compile(_SPLIT), regex.compile(f"(?V1)[{newer}]"), regex.compile("(?V1)" + exact)


@functools.cache
def byte_pair_encoder(tokenizer_file: str) -> BytePairEncoder:
    """The worker's encoder, so that tasks find the words that earlier ones learned."""
    return BytePairEncoder(tokenizer_file)


class BytePairEncoder:
    """Ids of texts under the merge rules of a byte-level tokenizer file.

    Special tokens written out in a text become their ids, as the tokenizer
    itself does by default. Each distinct word is merged once; the memory of
    words is emptied once it holds about ``max_bytes``.
    """

    def __init__(self, tokenizer_file: str, max_bytes: int = 150_000_000):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        # The vocabulary writes a byte that is no printable Latin-1 character as
        # the next free character from 256 on.
        hidden = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
        byte_of = {chr(256 + hidden.index(b)) if b in hidden else chr(b): b for b in range(256)}
        vocab = spec["model"]["vocab"]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*vocab.values(), *self._special.values()]) + 1)
        for token, i in vocab.items():
            if token not in self._special:
                self.tokens[i] = bytes(byte_of[c] for c in token)
        for token, i in self._special.items():
            self.tokens[i] = token.encode()
        self._special_split = re.compile("(" + "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None

        self._byte_ids = np.zeros(256, np.int32)
        for c, b in byte_of.items():
            self._byte_ids[b] = vocab[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * len(self.tokens) + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int32)  # by rank
        self._known: dict[str, bytes] = {}
        self._held, self._max_bytes = 0, max_bytes

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of ids; ``_NO_MERGE`` where there is none."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NO_MERGE)

    def _merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of the same length, as packed 32-bit integers."""
        width = len(words[0])
        parts = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)].reshape(-1, width)
        ranks = np.full(parts.shape, _NO_MERGE, np.int32)  # a row's last rank stands for its end
        ranks[:, :-1] = self._rank(parts[:, :-1], parts[:, 1:])
        done: list[bytes] = [b""] * len(words)
        rows = np.arange(len(words))
        while len(rows):
            first = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), first]
            final = best == _NO_MERGE
            if final.any():
                for row, ids in zip(rows[final].tolist(), parts[final]):
                    done[row] = ids.tobytes()
                rows, parts, ranks, first, best = (x[~final] for x in (rows, parts, ranks, first, best))
                if not len(rows):
                    break
            # Delete the boundary after part ``first``: what lies behind moves up by one.
            width = parts.shape[1] - 1
            each = np.arange(len(rows))
            behind = np.arange(width) >= first[:, None]
            merged = np.where(behind, parts[:, 1:], parts[:, :-1])
            merged[each, first] = self._merged[best]
            parts, ranks = merged, np.where(behind, ranks[:, 1:], ranks[:, :-1])
            # Rows grow shorter in step, so the last part of each is always the last column.
            after, before = first < width - 1, first > 0
            ranks[each[after], first[after]] = self._rank(
                parts[each[after], first[after]], parts[each[after], first[after] + 1])
            ranks[each[before], first[before] - 1] = self._rank(
                parts[each[before], first[before] - 1], parts[each[before], first[before]])
        return done

    def _merge_long(self, word: bytes) -> bytes:
        """Ids of one long word: open merges wait in a heap, parts are chained."""
        parts = self._byte_ids[np.frombuffer(word, np.uint8)]
        ranks = self._rank(parts[:-1], parts[1:])
        open_merges = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks != _NO_MERGE)]
        heapq.heapify(open_merges)
        ids, end = parts.tolist(), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        current = ranks.tolist() + [_NO_MERGE]

        def refresh(i: int) -> None:
            current[i] = _NO_MERGE
            if after[i] < end:
                current[i] = int(self._rank(np.array([ids[i]]), np.array([ids[after[i]]]))[0])
                if current[i] != _NO_MERGE:
                    heapq.heappush(open_merges, (current[i], i))

        while open_merges:
            rank, i = heapq.heappop(open_merges)
            if current[i] != rank:
                continue  # one of its parts has changed since
            gone = after[i]
            ids[i], ids[gone], after[i], current[gone] = int(self._merged[rank]), -1, after[gone], _NO_MERGE
            if after[i] < end:
                before[after[i]] = i
            refresh(i)
            if before[i] >= 0:
                refresh(before[i])
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def _learn(self, words: set[str]) -> None:
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode("utf-8", "surrogatepass")
            by_length.setdefault(len(data), []).append((word, data))
        for length, own in by_length.items():
            data = [d for _, d in own]
            ids = self._merge_short(data) if length <= _SHORT_WORD else map(self._merge_long, data)
            self._known.update(zip((word for word, _ in own), ids))
            self._held += len(own) * (200 + 5 * length)  # two objects and their slot

    def _words(self, text: str) -> list[str]:
        split, newer, exact = _splitters()
        return (exact if not text.isascii() and newer.search(text) else split).findall(text)

    def packed(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        special = {t: np.int32(i).tobytes() for t, i in self._special.items()}
        split = []
        for text in texts:
            if any(token in text for token in special):
                pieces = self._special_split.split(text)
                split.append([w for p in pieces for w in ([p] if p in special else self._words(p))])
            else:
                split.append(self._words(text))
        if self._held > self._max_bytes:
            self._known.clear()
            self._held = 0
        self._learn(set().union(*split).difference(self._known, special))
        self._known.update(special)
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per row its ``doc_id`` and ``ids``, the whole text's token ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty and has no ids; rows repeated in the table return as
    often; an empty table gives an empty result. A text of any length is
    encoded whole, by one task.
    """
    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa
        encoder = byte_pair_encoder(tokenizer_file)
        for batch in batches:
            docs, texts = batch["doc_id"], batch["text"].to_pylist()
            for own in in_blocks(texts):
                packed = encoder.packed(texts[own])
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [docs[own.start:own.stop], pa.ListArray.from_arrays(pa.array(ends), ids)], ["doc_id", "ids"])

    return documents_with_text(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with its column ``ids`` replaced by ``text``, the decoded text.

    Bytes that form no valid UTF-8 become replacement characters; null ids and
    no ids give an empty text. An id that the vocabulary lacks is an error.
    """
    kept = [c for c in encoded.columns if c != "ids"]

    def decode(batches: Iterator) -> Iterator:
        import pyarrow as pa
        tokens = byte_pair_encoder(tokenizer_file).tokens.__getitem__
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                texts = [b"".join(map(tokens, ids or ())).decode("utf-8", "replace")
                         for ids in rows["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in kept), pa.array(texts, pa.string())],
                                                 [*kept, "text"])

    schema = encoded.drop("ids").withColumn("text", F.lit("")).schema
    return encoded.select(*kept, "ids").mapInArrow(decode, schema)


def run_encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; checksums of its ids and of the text that comes back."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), tokenizer_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids")
    return decode_texts(encoded, tokenizer_file).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
