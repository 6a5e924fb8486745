"""Token counts of texts by byte-pair merges applied to many words at a time.

Pre-tokens of a batch lie one after another in numpy arrays. In each round every sequence applies
its pair of lowest rank, wherever it occurs, and sequences without a mergeable pair leave; what is
left of a sequence are its tokens. Each distinct word is counted once per worker.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabreport.llm.encoding import MARK
from tabreport.llm.rows import packed, slices, unpacked

KNOWN_WORDS = 800_000
SEGMENT_BYTES = 1 << 20
NEVER = np.iinfo(np.int64).max


def segments(text: bytes, size: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """``text`` in pieces of about ``size`` bytes that end at ASCII white space."""
    first = 0
    while len(text) - first > size:
        cuts = [x for x in (text.find(c, first + size) for c in (b" ", b"\n", b"\t")) if x >= 0]
        if not cuts:
            break
        yield text[first : min(cuts)]
        first = min(cuts)
    yield text[first:]


class MergeCounter:
    """Counts tokens with the merges of a vocabulary file whose words end in a suffix and drop white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.splitter = Tokenizer.from_file(path)
        special = [x.content for x in self.splitter.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)))
        self.special_bytes = [x.lower().encode() for x in special]
        pairs = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        letters = [x for x in vocabulary if len(x) == 1]
        self.inner, self.final = np.zeros((2, max(map(ord, letters)) + 1), np.int64)
        for x in letters:
            self.inner[ord(x)], self.final[ord(x)] = vocabulary[x], vocabulary[x + suffix]
        self.known: dict[bytes, int] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NEVER`` if it doesn't merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], NEVER)

    def merge(self, tokens: list[str]) -> np.ndarray:
        """How many tokens each non-empty pre-token (in the vocabulary's byte letters) is left with."""
        counts = np.array([len(x) for x in tokens], np.int64)
        codes = np.frombuffer("".join(tokens).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(counts) - 1
        symbols = self.inner[codes]
        symbols[ends] = self.final[codes[ends]]
        owner = np.repeat(np.arange(len(tokens)), counts)
        ranks = np.full(len(symbols), NEVER)
        ranks[:-1] = self.ranks(symbols[:-1], symbols[1:])
        ranks[ends] = NEVER
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(first, len(owner)))
            least = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            going = least < NEVER
            if not going.all():  # counts of finished sequences stand
                symbols, owner, ranks, least = symbols[going], owner[going], ranks[going], least[going]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == least)
            new = np.concatenate(([True], np.diff(at) > 1))
            run = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]  # of overlapping pairs, every other one from the left
            symbols[at] = self.merged[ranks[at]]
            counts -= np.bincount(owner[at], minlength=len(counts))
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            place = np.cumsum(stay)[at] - 1
            symbols, owner, ranks = symbols[stay], owner[stay], ranks[stay]
            changed = np.unique(np.concatenate((place, place[place > 0] - 1)))
            follows = np.minimum(changed + 1, len(symbols) - 1)
            joined = (owner[follows] == owner[changed]) & (follows > changed)
            ranks[changed] = np.where(joined, self.ranks(symbols[changed], symbols[follows]), NEVER)
        return counts

    def _learn(self, words: list[bytes]) -> None:
        tokens, of, counts = [], [], np.zeros(len(words), np.int64)
        plain, odd = [], []
        for i, word in enumerate(words):
            (odd if b"<|" in word or MARK.encode() in word else plain).append(i)
        split = lambda text: [x for x, _ in self.splitter.pre_tokenizer.pre_tokenize_str(self.splitter.normalizer.normalize_str(text))]
        mark = split(MARK)[0]
        for begin in range(0, len(plain), 1000):
            some = plain[begin : begin + 1000]
            word = 0
            for x in split(f" {MARK} ".join(words[i].decode() for i in some)):
                if x == mark:
                    word += 1
                else:
                    tokens.append(x)
                    of.append(some[word])
        for i in odd:
            text = words[i].decode()
            counts[i] += len(self.special.findall(text))
            found = [x for part in self.special.split(text) for x in split(part)]
            tokens += found
            of += [i] * len(found)
        if tokens:
            np.add.at(counts, of, self.merge(tokens))
        self.known.update(zip(words, counts.tolist(), strict=True))

    def count(self, text: bytes) -> int:
        """Tokens of a text whose words are all known."""
        return sum([self.known[w] for w in text.split()])

    def counts(self, texts: list[bytes]) -> list[int]:
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        out = []
        for text in texts:
            lower = text.lower()
            # Letters that a combining mark (U+0300 to U+033F, U+0344) may join, and special strings, keep their case.
            out.append(text if b"\xcc" in lower or b"\xcd\x84" in lower or any(x in lower for x in self.special_bytes) else lower)
        known = self.known
        parts = [list(segments(x)) for x in out]
        if new := {w for pieces in parts for x in pieces for w in x.split() if w not in known}:
            self._learn(list(new))
        return [sum(map(self.count, pieces)) for pieces in parts]


@lru_cache(maxsize=2)
def merge_counter(path: str) -> MergeCounter:
    """The counter for a vocabulary file, kept by the Python worker from one task to the next."""
    return MergeCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text, without begin or end tokens.

    Special strings inside a text count as one token each. Null counts as empty: no bytes, no
    tokens. Input columns named like a result are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = merge_counter(tokenizer)
        for rows in slices(batches, text):
            found = counter.counts(rows.field(text).cast(pa.binary()).fill_null(b"").to_pylist())
            yield pa.RecordBatch.from_arrays([rows, pa.array(found, pa.int64())], names=["row", "n_tokens"])

    schema = docs.select(packed(docs), F.lit(0).cast("long").alias("n_tokens")).schema
    found = docs.select(packed(docs)).mapInArrow(run, schema)
    size = F.coalesce(F.octet_length(F.col("row").getField(text)), F.lit(0)).cast("long")
    return unpacked(found.withColumn("n_bytes", size), ["n_bytes", "n_tokens"])
