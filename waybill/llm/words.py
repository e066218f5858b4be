"""Splitting texts into words and encoding them word by word, inside tasks."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np

# ASCII capitals to small letters; every other byte stays.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# A word of Latin letters, then ASCII punctuation. Its letters and its punctuation
# are tokenized apart from each other.
_PLAIN = re.compile(r"([a-zA-ZÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

# Byte-level vocabularies write a byte that is no printable Latin-1 character
# as the next free character from 256 on. Small Latin letters have three such bytes.
_UNPRINTABLE = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
_BYTE_LETTERS = [(chr(b), chr(256 + _UNPRINTABLE.index(b))) for b in (0x9F, 0xA0, 0xAD)]


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased, cut at ASCII white space only."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split()


def in_blocks(texts: list, max_length: int = 4_000_000) -> Iterator[slice]:
    """Slices of a batch of texts, each of about ``max_length`` or a single longer text."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if i > first and held + len(text) > max_length:
            yield slice(first, i)
            first, held = i, 0
        held += len(text)
    yield slice(first, len(texts))


@functools.cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder, so that tasks find the words that earlier ones learned."""
    return WordEncoder(tokenizer_file)


class WordEncoder:
    """Token ids of whole texts, remembering each word's ids.

    The tokenizer must ignore case and drop white space without ever joining
    across it, so that a text's ids are those of its words in turn. Each
    distinct word is then encoded once per worker. The memory is emptied once
    it holds about ``max_bytes``.

    Plain words, nearly all of them, skip the tokenizer's normaliser and
    splitter and go to its merge rules directly, many at a time. Whether this
    gives the same ids is tried out once, on a few words.
    """

    def __init__(self, tokenizer_file: str, max_bytes: int = 120_000_000):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2") if size <= 65_536 else np.dtype("<u4")
        self._known: dict[bytes, bytes] = {}
        self._held, self._max_bytes = 0, max_bytes

        self._merges = None
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if suffix:
            self._ends_word = np.zeros(size, bool)
            for token, i in self._tokenizer.get_vocab().items():
                self._ends_word[i] = token.endswith(suffix)
            self._merges = Tokenizer.from_file(tokenizer_file)
            self._merges.normalizer = normalizers.Sequence([])
            self._merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            trial = ["Plain", "Wörter", "déjà", "ÇA", "x", "unquestionably", "straße", "así", "voilà"]
            if self._merged(trial) != self._encoded(trial):
                self._merges = None

    def _encoded(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in
                self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _merged(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        text = " ".join(words).lower().encode().decode("latin-1")
        for byte, letter in _BYTE_LETTERS:
            text = text.replace(byte, letter)
        ids = np.array(self._merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
        ends = [0, *((np.flatnonzero(self._ends_word[ids]) + 1) * self.dtype.itemsize).tolist()]
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]

    def _learn(self, words: set[bytes]) -> None:
        known, plain, marked, other = self._known, {}, [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            match = self._merges and _PLAIN.fullmatch(text)
            if not match:
                other.append((word, text))
                continue
            letters, mark = match.groups()
            core = word[:len(word) - len(mark)]
            if mark:
                marked.append((word, core, mark))
            if core not in known:
                plain[core] = letters
        known.update(zip(plain, self._merged(list(plain.values())), strict=True))
        marks = {mark for _, _, mark in marked}
        mark_ids = dict(zip(marks, self._encoded(list(marks))))
        for word, core, mark in marked:
            known[word] = known[core] + mark_ids[mark]
        known.update(zip((word for word, _ in other), self._encoded([text for _, text in other])))
        new = words.union(plain)
        self._held += sum(map(len, new)) + 180 * len(new)  # two objects and their slot

    def packed(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian integers of ``dtype``."""
        result = []
        for first in range(0, len(texts), 256):  # new words are encoded together
            split = []
            for text in texts[first:first + 256]:
                data = (text or "").encode("utf-8", "surrogatepass")
                # Special tokens are written in angle brackets and keep their case.
                split.append((data if b"<" in data else data.translate(LOWER_ASCII)).split())
            if self._held > self._max_bytes:
                self._known.clear()
                self._held = 0
            self._learn(set().union(*split).difference(self._known))
            result += [b"".join(map(self._known.__getitem__, words)) for words in split]
        return result
