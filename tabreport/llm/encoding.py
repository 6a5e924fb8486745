"""Token ids by the tokenizers library, with each distinct word encoded once.

A tokenizer that drops white space gives a text the ids of its words one after another. Such a
text is split at ASCII white space and the ids of its words are looked up; the library encodes
the words not seen before (two words are taken for one only if their 64-bit hashes collide). With any other tokenizer the library encodes the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tabreport.llm.exchange import member
from tabreport.llm.rows import text_bytes
from tabreport.llm.words import LOWER, NOT_SPACE, word_hashes, word_spans

WORD_FILE = "word_bpe_49k.json"
KNOWN_WORDS = 1_000_000
SLOTS = 1 << 18  # for words that occur often, found without a search
MARK = "\x01"


def tokenizer_file(name: str = WORD_FILE) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to unsigned 32-bit ids, without begin or end ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = self._ids("ab cd\n e") == self._ids("ab") + self._ids("cd") + self._ids("e")
        self.lower_case = self._ids("ABC") == self._ids("abc")
        self.special = [x.content.lower().encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = self._ids(MARK)
        letters = [*map(chr, range(0x61, 0x7B)), "abcdefghijklmnopqrstuvwxyz", "hello", "tokens"]
        self.letters_as_they_are = all(self._ids(x) == self._model_ids(x) for x in letters)
        self.forget()

    def forget(self) -> None:
        """Words seen so far: sorted hashes, and where their ids lie in ``ids``."""
        self.hashes, self.first, self.sizes, self.ids = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, "<u4")
        # A slot is named by the last bits of a hash; an empty one holds a value that belongs elsewhere.
        self.often, self.often_first, self.often_sizes = ~np.arange(SLOTS, dtype=np.uint64), np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)

    def forget_rare(self) -> None:
        """Forget all words but those that have a slot."""
        full = np.flatnonzero((self.often & np.uint64(SLOTS - 1)).astype(np.int64) == np.arange(SLOTS))
        full = full[np.argsort(self.often[full])]
        hashes, first, sizes, ids = self.often[full], self.often_first[full], self.often_sizes[full], self.ids
        before = np.cumsum(sizes) - sizes
        self.hashes, self.first, self.sizes = hashes, before, sizes
        self.ids = ids[np.repeat(first - before, sizes) + np.arange(sizes.sum())]
        self.often_first[full] = before

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int]:
        """Ids of a word that needs no normalizing and no splitting."""
        return [x.id for x in self.tokenizer.model.tokenize(word)]

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for x in found for i in x], "<u4"), np.array([len(x) for x in found], np.int64)

    def _encoded_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.letters_as_they_are:
            return self._encoded_lines(texts)
        # Words of the letters a to z go straight to the vocabulary's model.
        plain = np.array([x.isascii() and x.isalpha() and x.islower() for x in texts], bool)
        model = self.tokenizer.model
        found = [[y.id for y in model.tokenize(x)] for x, is_plain in zip(texts, plain.tolist(), strict=True) if is_plain]
        ids, lengths = self._encoded_lines([x for x, is_plain in zip(texts, plain.tolist(), strict=True) if not is_plain])
        sizes = np.empty(len(texts), np.int64)
        sizes[plain], sizes[~plain] = [len(x) for x in found], lengths
        out, of_plain = np.empty(sizes.sum(), "<u4"), np.repeat(plain, sizes)
        out[of_plain], out[~of_plain] = [i for x in found for i in x], ids
        return out, sizes

    def _encoded_lines(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.mark) != 1 or any(MARK in x for x in texts):
            return self._encoded(texts)
        # Many words to a text, with a mark between them: far less work than a text for each word.
        lines = [f" {MARK} ".join([*texts[i : i + 1000], ""]) for i in range(0, len(texts), 1000)]
        ids = np.array([i for x in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False) for i in x.ids], "<u4")
        marks = ids == self.mark[0]
        return ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word begin in ``ids``, and how many there are; new words are encoded first."""
        if len(self.hashes) > KNOWN_WORDS:
            self.forget_rare()
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        starts_at, sizes = self.often_first.take(slots), self.often_sizes.take(slots)
        rest = np.flatnonzero(self.often.take(slots) != hashes)
        values, one, which, counts = np.unique(hashes[rest], return_index=True, return_inverse=True, return_counts=True)
        unknown = ~member(values, self.hashes)
        if unknown.any():
            raw, new = data.tobytes(), rest[one[unknown]]
            ids, lengths = self._encoded_words([raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            at = np.searchsorted(self.hashes, values[unknown])
            self.hashes, self.sizes = np.insert(self.hashes, at, values[unknown]), np.insert(self.sizes, at, lengths)
            self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(lengths) - lengths)
            self.ids = np.concatenate((self.ids, ids))
        at = np.searchsorted(self.hashes, values)
        starts_at[rest], sizes[rest] = self.first[at][which], self.sizes[at][which]
        # The most frequent word of a slot comes last and stays.
        order = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 1) :]
        slots = (values[order] & np.uint64(SLOTS - 1)).astype(np.int64)
        self.often[slots], self.often_first[slots], self.often_sizes[slots] = values[order], self.first[at[order]], self.sizes[at[order]]
        return starts_at, sizes

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``end_id``, and how many come before each text (and at the end)."""
        data, bounds = text_bytes(texts)
        if not self.by_word:
            ids, sizes = self._encoded(texts.fill_null("").to_pylist())
            before = np.concatenate(([0], np.cumsum(sizes)))
            return np.insert(ids, before[1:], end_id), before + np.arange(len(before))
        if self.lower_case:
            raw, lower = data.tobytes(), LOWER[data]
            small = lower.tobytes()
            # Letters that a combining mark (U+0300 to U+033F, U+0344) may join, and special strings, keep their case.
            if any(x in small for x in (b"\xcc", b"\xcd\x84", *self.special)):
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    if any(small.find(x, a, b) >= 0 for x in (b"\xcc", b"\xcd\x84", *self.special)):
                        lower[a:b] = np.frombuffer(raw[a:b], np.uint8)
            data = lower
        starts, ends, counts = word_spans(data, bounds, NOT_SPACE)
        first, sizes = self.words(data, starts, ends, word_hashes(data, starts, ends))
        before = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(first - before[:-1], sizes) + np.arange(before[-1])]
        return np.insert(ids, before[counts[1:]], end_id), before[counts] + np.arange(len(counts))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for a vocabulary file, kept by the Python worker from one task to the next."""
    return TextEncoder(path)
