"""Which tokens of one vocabulary stand for which of another, over a whole corpus.

Both tokenizers encode a text; where tokens of both end at the same byte, the text is cut into
groups, and all tokens of a group are linked with each other. A space between two other characters
is always such a place, so each distinct word is encoded once per worker.

Documents are indexed in blocks. For every linked pair of ids a block holds bitmaps of its
documents, one for each binary digit (plane) of the number of links in a document. A bitmap is
stored as sorted places or as bits, whichever is shorter. The planes' union counts a pair's documents;
its postings then carry the corpus-wide count back to each document.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tabreport.llm.rows import packed, slices, unpacked
from tabreport.llm.staging import staged

BLOCK_BYTES = 8 << 20
BLOCK_DOCS = 1 << 16
KNOWN_WORDS = 250_000
WORDS_AT_ONCE = 2000
ROWS_AT_ONCE = 20_000
# How byte-level vocabularies split a text into words before they merge.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
CHANGED, SPACED = -1, -2  # words that a tokenizer changes; words with white space at an end
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


def byte_level_encoder(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """Encode a text by a byte-level vocabulary file, without special tokens; and the bytes of each id.

    If ids follow the order of merges, as is usual, tiktoken applies them, which is several times faster.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    vocabulary, merges = stored["model"]["vocab"], stored["model"]["merges"]
    letters, special = byte_letters(), {x["content"] for x in stored["added_tokens"]}
    tokens = {t: bytes(map(letters.__getitem__, t)) for t in vocabulary if t not in special}
    texts = [b""] * (max([*vocabulary.values(), *(x["id"] for x in stored["added_tokens"])]) + 1)
    for token, data in tokens.items():
        texts[vocabulary[token]] = data
    joined = [vocabulary["".join(x.split(" ") if isinstance(x, str) else x)] for x in merges]
    splitter = stored["pre_tokenizer"]
    if joined == list(range(256, 256 + len(merges))) and splitter["type"] == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]:
        ranks = {data: vocabulary[token] for token, data in tokens.items()}
        return tiktoken.Encoding(path, pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, texts
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids, texts


def ragged(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``first[i], first[i] + 1, ...`` of all i, ``sizes[i]`` of each."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(first - before, sizes) + np.arange(int(sizes.sum()))


class _Part(NamedTuple):
    """Aligned documents: their rows, groups and numbers, and their distinct links (text, pair of ids, times)."""

    rows: pa.StructArray
    groups: list[str]
    numbers: np.ndarray
    texts: np.ndarray
    links: np.ndarray
    times: np.ndarray


class Linker:
    """Links the tokens of a byte-level vocabulary file (A) and a sentence-piece model (B), word by word."""

    def __init__(self, a: str, b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.encode_a, self.bytes_a = byte_level_encoder(a)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b)
        ids = range(self.b.get_piece_size())
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, map(self.b.id_to_piece, ids), strict=True)]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in y]) for y in (self.bytes_a, self.bytes_b))
        # Each id as text, followed by what comes after it in a group or at its end.
        self.listed = [f"{i}{c}" for end, n in (("|", len(self.bytes_a)), (";", len(self.bytes_b))) for c in (",", end) for i in range(n)]
        self.forget()

    def forget(self) -> None:
        """Words seen so far, the text of their groups, their numbers, and where their links lie in ``links``."""
        self.words: dict[str, int] = {}
        self.glued: dict[str, int] = {}
        self.groups: list[str] = []
        self.numbers = np.empty((0, 4), np.int64)
        self.first, self.sizes = np.empty((2, 0), np.int64)
        self.links, self.times = np.empty((2, 0), np.int64)

    def _learn(self, words: list[str], known: dict[str, int]) -> None:
        """Encode new words that stand between single spaces, many at once."""
        text = " ".join(words)
        a = self.encode_a(f" {text}")
        b = self.b.encode(text, num_threads=1)
        whole = f" {text}".encode()
        if b"".join([self.bytes_a[i] for i in a]) != whole or b"".join([self.bytes_b[i] for i in b]) != whole:
            if len(words) > 1:
                middle = len(words) // 2
                self._learn(words[:middle], known)
                self._learn(words[middle:], known)
            else:  # some tokenizer changes this word
                known[words[0]] = CHANGED
            return
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        # Tokens without bytes don't occur, so ends are distinct.
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        words_end = np.cumsum([len(x.encode()) + 1 for x in words])
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        word = np.searchsorted(words_end, ends)
        # Distinct ids of each group and how often they occur there, then all pairs of them.
        (keys_a, times_a), (keys_b, times_b) = (np.unique(g << 32 | x, return_counts=True) for g, x in ((group_a, a), (group_b, b)))
        n_b, first_b = np.bincount(keys_b >> 32, minlength=len(ends)), np.searchsorted(keys_b >> 32, np.arange(len(ends)))
        g = keys_a >> 32
        right = ragged(first_b[g], n_b[g])
        left = np.repeat(np.arange(len(keys_a)), n_b[g])
        links = (keys_a[left] & 0xFFFFFFFF) * len(self.bytes_b) + (keys_b[right] & 0xFFFFFFFF)
        times = times_a[left] * times_b[right]
        owner = word[g[left]]
        sizes = np.bincount(owner, minlength=len(words))
        numbers = [np.bincount(word[group_a], minlength=len(words)), np.bincount(word[group_b], minlength=len(words)),
                   np.bincount(word, minlength=len(words)), np.bincount(owner, times, len(words)).astype(np.int64)]
        # Ids in the order in which the groups list them, and the place of their texts in ``listed``.
        last_a, last_b = (np.append(x[1:] != x[:-1], True) for x in (group_a, group_b))
        n_a, n_b = len(self.bytes_a), len(self.bytes_b)
        order = np.argsort(np.concatenate((group_a * 2, group_b * 2 + 1)), kind="stable")
        listed = np.concatenate((a + last_a * n_a, b + last_b * n_b + 2 * n_a))[order]
        texts = list(map(self.listed.__getitem__, listed.tolist()))
        ends = np.cumsum(numbers[0] + numbers[1]).tolist()
        known.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
        self.groups += ["".join(texts[i:j]) for i, j in zip([0, *ends], ends)]
        self.new.append((np.stack(numbers, 1), sizes, links, times))

    def learn(self, words: list[str], known: dict[str, int], at_once: int) -> None:
        self.new: list[tuple[np.ndarray, ...]] = []
        for i in range(0, len(words), at_once):
            self._learn(words[i : i + at_once], known)
        if self.new:
            numbers, sizes, links, times = map(np.concatenate, zip(*self.new, strict=True))
            self.first = np.concatenate((self.first, len(self.links) + np.cumsum(sizes) - sizes))
            self.numbers, self.sizes = np.concatenate((self.numbers, numbers)), np.concatenate((self.sizes, sizes))
            self.links, self.times = np.concatenate((self.links, links)), np.concatenate((self.times, times))

    def align(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The groups of each text and its numbers; and each text's distinct links: text, pair of ids, times."""
        if len(self.groups) > KNOWN_WORDS:
            self.forget()
        parts = [x.split(" ") if x else [] for x in texts]
        new = list(set().union(*parts).difference(self.words))
        spaced = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        self.words |= dict.fromkeys(spaced, SPACED)
        self.learn([w for w in new if w not in spaced], self.words, WORDS_AT_ONCE)
        found = [list(map(self.words.__getitem__, x)) for x in parts]
        for i in [i for i, x in enumerate(found) if x and min(x) < 0]:
            if SPACED in found[i]:
                part = BETWEEN.split(texts[i])
                self.learn(list(set(part).difference(self.glued)), self.glued, 1)
                found[i] = [self.glued[w] for w in part]
            if CHANGED in found[i]:
                found[i] = []
        groups = ["".join(map(self.groups.__getitem__, x))[:-1] for x in found]
        words = np.fromiter(chain.from_iterable(found), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(x) for x in found])
        numbers = np.stack([np.bincount(text, x, len(texts)).astype(np.int64) for x in self.numbers[words].T], 1)
        keys, often = np.unique(text << 32 | words, return_counts=True)
        text, words = keys >> 32, keys & 0xFFFFFFFF
        at, sizes = ragged(self.first[words], self.sizes[words]), self.sizes[words]
        text, links, times = np.repeat(text, sizes), self.links[at], self.times[at] * np.repeat(often, sizes)
        keys = links << 16 | text
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        keys = keys[first]
        return groups, numbers, keys & 0xFFFF, keys >> 16, np.add.reduceat(times, first) if len(first) else times


@lru_cache(maxsize=1)
def linker(a: str, b: str) -> Linker:
    """The linker of two vocabulary files, kept by the Python worker from one task to the next."""
    return Linker(a, b)


def postings(slots: np.ndarray, links: np.ndarray, times: np.ndarray, docs: int, size_b: int) -> dict[str, pa.Array]:
    """Per pair of ids (a * ``size_b`` + b) its number of documents and its planes, from the links of a block's documents."""
    order = np.argsort(links << 16 | slots)
    slots, links, times = slots[order].astype("<u2"), links[order], times[order]
    first = np.flatnonzero(np.diff(links, prepend=-1))
    pair = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(links))))
    depth = int(times.max()).bit_length() if len(times) else 0
    # Every set digit of a number of links is an entry of that plane; planes may be empty below a set one.
    digits = [np.flatnonzero(times >> k & 1) for k in range(depth)]
    planes = np.array([int(x).bit_length() for x in np.maximum.reduceat(times, first)], np.int64) if len(first) else first
    before = np.cumsum(planes) - planes
    plane = np.concatenate([before[pair[x]] + k for k, x in enumerate(digits)]) if digits else np.empty(0, np.int64)
    entry = np.concatenate(digits) if digits else np.empty(0, np.int64)
    entry = entry[np.argsort(plane, kind="stable")]
    sizes = np.bincount(plane, minlength=int(planes.sum()))
    ends = np.cumsum(sizes)
    data, width = slots[entry], -(-docs // 8)
    # A bitmap whose places would take more room than its bits is stored as bits, after a byte that says so.
    maps: list[bytes] = []
    for start, end in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
        if 2 * (end - start) < width:
            maps.append(b"\0" + data[start:end].tobytes())
        else:
            bits = np.zeros(docs, bool)
            bits[data[start:end]] = True
            maps.append(b"\1" + np.packbits(bits).tobytes())
    lists = pa.ListArray.from_arrays(pa.array(np.append(before, len(maps)), pa.int32()), pa.array(maps, pa.binary()))
    return {"a": pa.array(links[first] // size_b), "b": pa.array(links[first] % size_b),
            "n_docs": pa.array(np.bincount(pair, minlength=len(first)), pa.int64()),
            "n_links": pa.array(np.add.reduceat(times, first) if len(first) else times, pa.int64()), "planes": lists}


def totals(planes: pa.ListArray, values: np.ndarray, docs: int) -> np.ndarray:
    """For each document of a block, the sum over its links of the value of the linked pair."""
    out = np.zeros(docs, np.int64)
    lists = planes.value_lengths().to_numpy(zero_copy_only=False)
    digit = np.arange(int(lists.sum())) - np.repeat(np.cumsum(lists) - lists, lists)
    weight = np.repeat(values, lists) << digit
    places, weights = [], []
    for bitmap, w in zip(planes.flatten().to_pylist(), weight.tolist(), strict=True):
        if bitmap[0]:
            out += np.unpackbits(np.frombuffer(bitmap, np.uint8, offset=1), count=docs).astype(np.int64) * w
        elif w:
            places.append(bitmap[1:])
            weights.append(w)
    at = np.frombuffer(b"".join(places), "<u2")
    np.add.at(out, at, np.repeat(np.array(weights, np.int64), [len(x) // 2 for x in places]))
    return out


def index_links(docs: DataFrame, a: str, b: str, text: str = "text", groups: Callable[[Column], Column] = lambda x: x) -> DataFrame:
    """Align every whole text under two vocabulary files and index the links; a staged table.

    It holds a row for each document (``row`` with its columns but the text, numbers of tokens,
    groups and links, and ``groups`` as ``a1,a2|b1;a3|b2,b3``, or what the given function makes of
    it) and one for each pair of ids in a block of documents. Null and empty texts, and those that a
    tokenizer doesn't give back byte for byte, have no tokens.
    """
    whole = docs.select(packed(docs))
    kept = [f for f in whole.schema["row"].dataType if f.name != text]
    ddl = "block long, slot int, n_a long, n_b long, n_groups long, n_links long, groups string, a int, b int, n_docs long, planes array<binary>"
    schema = StructType.fromDDL(ddl).add("row", StructType(kept))

    arrow = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<binary>": pa.list_(pa.binary())}
    types = {name: arrow[kind] for name, kind in (x.split(" ") for x in ddl.split(", "))}

    def block(parts: list[_Part], size_b: int) -> Iterator[pa.RecordBatch]:
        # A number of its own for each block; the table is staged, so only one attempt at a task counts.
        name, n = int.from_bytes(os.urandom(7), "little"), sum(len(x.groups) for x in parts)
        rows = pa.concat_arrays([x.rows for x in parts])
        fields = [f for f in rows.type if f.name != text]
        rows = pa.StructArray.from_arrays([rows.field(f.name) for f in fields], fields=fields) if fields else pa.array([{}] * n, pa.struct([]))
        made = {"slot": pa.array(range(n), pa.int32()), "groups": pa.array([g for x in parts for g in x.groups]), "row": rows}
        made |= dict(zip(NUMBERS, map(pa.array, np.concatenate([x.numbers for x in parts]).T.copy()), strict=True))
        before = np.cumsum([0, *(len(x.groups) for x in parts)])
        slots = np.concatenate([x.texts + k for x, k in zip(parts, before[:-1], strict=True)])
        pairs = postings(slots, np.concatenate([x.links for x in parts]), np.concatenate([x.times for x in parts]), n, size_b)
        for columns, size in ((made, n), (pairs, len(pairs["a"]))):
            for start in range(0, size, ROWS_AT_ONCE):
                part = {k: v.slice(start, ROWS_AT_ONCE) for k, v in columns.items()}
                length = min(ROWS_AT_ONCE, size - start)
                part["block"] = pa.array([name] * length, pa.int64())
                full = {c: part[c].cast(t) if c in part else pa.nulls(length, t) for c, t in (types | {"row": rows.type}).items()}
                yield pa.RecordBatch.from_arrays(list(full.values()), names=list(full))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link = linker(a, b)
        parts: list[_Part] = []
        size = n = 0
        for some in slices(batches, text):
            for start in range(0, len(some), BLOCK_DOCS):
                rows = some.slice(start, BLOCK_DOCS)
                if parts and (size > BLOCK_BYTES or n + len(rows) > BLOCK_DOCS):
                    yield from block(parts, len(link.bytes_b))
                    parts, size, n = [], 0, 0
                texts = rows.field(text).fill_null("").to_pylist()
                parts.append(_Part(rows, *link.align(texts)))
                size, n = size + sum(map(len, texts)), n + len(rows)
        if parts:
            yield from block(parts, len(link.bytes_b))

    return staged(whole.mapInArrow(run, schema).withColumn("groups", groups(F.col("groups"))), "token-links")


def pair_counts(index: DataFrame) -> DataFrame:
    """For every linked pair of ids: ``n_docs`` and ``n_links`` over the corpus, and whether no other B id is in more documents with its A id."""
    counts = index.where("a is not null").groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links"))
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))


def score_documents(index: DataFrame, counts: DataFrame) -> DataFrame:
    """Each document of an index with ``count_sum``, its links' document counts added up, and ``n_best``, its links that are best for their A id."""
    shared = counts.select("a", "b", F.col("n_docs").alias("total"), "best")
    scored = index.where("a is not null").select("a", "b", "block", "planes").join(shared, ["a", "b"]).select(F.col("block").alias("in_block"), "planes", "total", "best")
    docs = index.where("a is null").select("block", "slot", "groups", *NUMBERS, "row")
    schema = StructType([*docs.schema, *StructType.fromDDL("count_sum long, n_best long")])

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        slots = rows["slot"].to_numpy()
        sums = np.zeros((2, len(slots)), np.int64)
        for batch in found.to_batches():
            for out, column in zip(sums, ("total", "best"), strict=True):
                out += totals(batch["planes"], batch[column].cast(pa.int64()).to_numpy(), len(slots))
        return rows.append_column("count_sum", pa.array(sums[0][slots])).append_column("n_best", pa.array(sums[1][slots]))

    found = docs.groupBy("block").cogroup(scored.groupBy("in_block")).applyInArrow(score, schema)
    return unpacked(found, [*NUMBERS, "groups", "count_sum", "n_best"])
