"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

All ways to cut a text into known pieces form a lattice. A forward pass gives
every place the best score of reaching it; read backwards from the end, these
scores are exact estimates of what is still to come, so an A-star search finds
the best cuts in order and does no work beyond them. Characters without a piece
fall back to byte pieces, so every text can be rebuilt.

No piece spans the end of a word, so words are cut one by one and remembered.
The best cuts of a text combine those of its words: most words keep their best
cut, and only those whose second cut costs least are searched for more.
"""

from __future__ import annotations

import functools
import heapq
import math
import os
import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.tables import documents_with_text
from waybill.sources.tables import read_table

_SPACE = "▁"  # stands for a space within pieces
_PAD = b"\xff"
_WORDS = re.compile(f"\n|{_SPACE}+[^{_SPACE}\n]*|[^{_SPACE}\n]+")


@functools.cache
def piece_lattice(model_file: str, best: int) -> PieceLattice:
    """The worker's lattice, so that tasks find the words that earlier ones cut."""
    return PieceLattice(model_file, best)


class PieceLattice:
    """N-best segmentation with the pieces and scores of a vocabulary file."""

    def __init__(self, model_file: str, best: int = 4, max_bytes: int = 150_000_000):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        pieces = range(model.get_piece_size())
        self._bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in pieces if model.is_byte(i)}
        usable = [i for i in pieces if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scores = {i: model.get_score(i) for i in usable}
        if min(scores.values()) < -1000:
            # A merge vocabulary holds ranks, not log probabilities. Frequencies fall about as the rank does.
            total = sum(1 / (10 - s) for s in scores.values())
            scores = {i: -math.log((10 - s) * total) for i, s in scores.items()}
        self._pieces = {model.id_to_piece(i): (scores[i], i) for i in usable}
        self._byte_score = min(scores.values()) - 1
        self._longest = max(map(len, self._pieces))
        # The pieces letter by letter: each node has its next letters and, where a piece ends, its score.
        self._root: dict = {}
        for piece, (score, _) in self._pieces.items():
            following = self._root
            for letter in piece[:-1]:
                following = following.setdefault(letter, [{}, None])[0]
            following.setdefault(piece[-1], [{}, None])[1] = score
        self._packed = {piece: np.array([i], "<u4").tobytes() for piece, (_, i) in self._pieces.items()}
        for letter in self._root:
            self._fall_back(letter)
        if any(re.search(f"[^{_SPACE}]{_SPACE}|.\n|\n.", p) for p in self._pieces):
            raise ValueError("this vocabulary has pieces that span words")
        texts = [b""] * len(pieces)
        for piece, (_, i) in self._pieces.items():
            texts[i] = piece.replace(_SPACE, " ").encode()
        for byte, i in self._bytes.items():
            texts[i] = bytes([byte])
        # Padded to one width with a byte that no UTF-8 text has.
        width = max(map(len, texts))
        self._text = np.array([t.ljust(width, _PAD) for t in texts], f"S{width}")
        self.best, self._known, self._held, self._max_bytes = best, {}, 0, max_bytes

    @staticmethod
    def _spelled(letter: str) -> bytes:
        return letter.replace(_SPACE, " ").encode("utf-8", "replace")

    def _fall_back(self, letter: str) -> None:
        """Spell a letter in byte pieces where it is no piece itself."""
        node = self._root.setdefault(letter, [{}, None])
        if node[1] is None:
            raw = self._spelled(letter)
            node[1] = self._byte_score * len(raw)
            self._packed[letter] = np.array([self._bytes[b] for b in raw], "<u4").tobytes()

    def cuts(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The best segmentations of one word with their scores, best first."""
        size, pieces = len(word), self._pieces
        reach, arcs = [0.] + [-math.inf] * size, [[] for _ in range(size + 1)]
        for end in range(1, size + 1):
            for start in range(max(0, end - self._longest), end):
                piece = pieces.get(word[start:end])
                if piece:
                    arcs[end].append((start, piece[0], (piece[1],)))
            if word[end - 1] not in pieces:
                raw = self._spelled(word[end - 1])
                arcs[end].append((end - 1, self._byte_score * len(raw), tuple(self._bytes[b] for b in raw)))
            reach[end] = max(reach[start] + score for start, score, _ in arcs[end])
        found, order = [], 0
        agenda = [(-reach[size], 0, size, 0., None)]
        while agenda and len(found) < self.best:
            estimate, _, place, behind, path = heapq.heappop(agenda)
            if place == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((-estimate, tuple(ids)))
                continue
            for start, score, ids in arcs[place]:
                order += 1
                heapq.heappush(agenda, (-(reach[start] + score + behind), order, start, score + behind, (ids, path)))
        return found

    def best_cut(self, word: str) -> tuple[bytes, float, float]:
        """Ids and score of a word's best segmentation, and how far the second is behind.

        The forward pass is enough for this. The second best leaves the best path
        by one arc and goes on the best way from there, so it is as far behind as
        the closest runner-up at any place of the path.
        """
        size, root = len(word), self._root
        reach, came, behind = [0.] + [-math.inf] * size, [0] * (size + 1), [math.inf] * (size + 1)
        for start in range(size):
            if word[start] not in root:
                self._fall_back(word[start])
            here, following, end = reach[start], root, start
            for letter in word[start:]:
                node = following.get(letter)
                if node is None:
                    break
                end += 1
                following, score = node
                if score is not None:
                    total, best = here + score, reach[end]
                    if total > best:
                        reach[end], came[end], behind[end] = total, start, total - best
                    elif best - total < behind[end]:
                        behind[end] = best - total
        ids, place, gap = [], size, math.inf
        while place:
            start = came[place]
            if behind[place] < gap:
                gap = behind[place]
            ids.append(self._packed[word[start:place]])
            place = start
        ids.reverse()
        return b"".join(ids), reach[size], gap

    def segmentations(self, text: str | None) -> list[tuple[float, np.ndarray]]:
        """The best segmentations of a text: score and piece ids, best first."""
        if not text:
            return [(0., np.zeros(0, "<u4"))]
        words = _WORDS.findall(_SPACE + text.replace(" ", _SPACE))
        known = self._known
        if self._held > self._max_bytes:
            known.clear()
            self._held = 0
        for word in set(words).difference(known):
            known[word] = self.best_cut(word)
            self._held += 300 + 2 * len(word)
        packed, scores, gaps = map(list, zip(*map(known.__getitem__, words)))
        top = math.fsum(scores)
        # Any of the n best changes only words whose second cut is among the n - 1 least costly.
        open_words = heapq.nsmallest(self.best - 1, range(len(words)), key=gaps.__getitem__)
        options = [[(scores[i] - score, i, ids) for score, ids in self.cuts(words[i])] for i in open_words]
        ways = heapq.nsmallest(self.best, ((sum(c for c, _, _ in way), n, way) for n, way in enumerate(product(*options))))
        result = []
        for cost, _, way in ways:
            for _, i, ids in way:
                packed[i] = np.array(ids, "<u4").tobytes()
            result.append((top - cost, np.frombuffer(b"".join(packed), "<u4")))
        return result

    def decode(self, ids: np.ndarray) -> str:
        """The text that these pieces spell."""
        return self._text[ids].tobytes().translate(None, _PAD).decode("utf-8", "replace")[1:]


def segment_texts(docs: DataFrame, model_file: str, best: int = 4) -> DataFrame:
    """The ``best`` segmentations of every text, each decoded again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per document and ``rank`` (from 1): ``score``, ``ids``
    (little-endian 32-bit) and ``round_trip``, whether decoding gives the text
    back. A text with fewer ways to cut it has fewer rows; a null or empty text
    has one row without ids. Ties keep the order of the search. Repeated rows
    return as often; an empty table gives no rows.
    """
    def segment(batches: Iterator) -> Iterator:
        lattice = piece_lattice(model_file, best)
        for batch in batches:
            for low in range(0, len(batch), 500):
                rows = []
                for doc, text in zip(batch["doc_id"][low:low + 500], batch["text"][low:low + 500]):
                    rows += [(doc, rank, score, ids.tobytes(), lattice.decode(ids) == text)
                             for rank, (score, ids) in enumerate(lattice.segmentations(text), 1)]
                yield pd.DataFrame(rows, columns=["doc_id", "rank", "score", "ids", "round_trip"])

    return documents_with_text(docs).mapInPandas(
        segment, "doc_id long, rank int, score double, ids binary, round_trip boolean")


def run_segment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best segmentations of all documents, with a checksum of their ids."""
    found = segment_texts(read_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", "rank", "score", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
                        F.crc32("ids").alias("ids_crc32"), "round_trip")
