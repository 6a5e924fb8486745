"""Benchmark decontamination: find passages of test items in documents by winnowed fingerprints.

Of every ``span - gram + 1`` consecutive word k-grams the one with the least hash is kept, in test
items and documents alike, so any shared run of ``span`` words shares a kept fingerprint.
Documents are probed for the fingerprints of the items; around each hit, all ``span``-word
windows are compared with the windows of the items, which extends it to the whole shared passage.

The items go to the tasks in blocks of a bounded size, documents stay where they are: there is no
shuffle, and the size of a document's source, or how often a passage repeats, does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreport.llm.rows import packed, slices, text_bytes, unpacked
from tabreport.llm.words import ALPHANUMERIC, LOWER, covered, whole_windows, window_hashes, word_hashes, word_spans

SPAN = 10
GRAM = 5
# Text of test items held by a task at a time; more items take more passes over the rows.
BLOCK_BYTES = 16 << 20


@dataclass
class Windows:
    """Distinct windows of one width, their items, and the fingerprints that lead to them."""

    width: int
    gram: int
    fingerprints: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    items: np.ndarray


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and the number of words before each text."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends, counts = word_spans(data, bounds, ALPHANUMERIC)
    return word_hashes(data, starts, ends), counts


def kept_grams(words: np.ndarray, counts: np.ndarray, gram: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of k-grams that are the least of some window of ``width`` words."""
    hashes = window_hashes(words, gram)
    hashes[~whole_windows(counts, gram)] = np.iinfo(np.uint64).max
    n = len(hashes) - (width - gram)
    if n <= 0:
        return np.empty(0, np.int64), hashes[:0]
    least = hashes[:n].copy()
    for shift in range(1, width - gram + 1):
        np.minimum(least, hashes[shift : shift + n], out=least)
    kept = np.zeros(len(hashes), bool)
    for shift in range(width - gram + 1):
        kept[shift : shift + n] |= hashes[shift : shift + n] == least
    places = np.flatnonzero(kept)
    return places, hashes[places]


def indexed_items(texts: pa.Array, ids: np.ndarray, span: int, gram: int) -> list[Windows]:
    """The windows of test items: ``span`` words each, or a shorter item's whole word sequence."""
    words, counts = hashed_words(texts)
    sizes = np.diff(counts)
    found = []
    for width in np.unique(np.minimum(sizes[sizes > 0], span)):
        width = int(width)
        used = sizes >= span if width == span else sizes == width
        own = words[np.repeat(used, sizes)]
        own_counts = np.concatenate(([0], np.cumsum(sizes[used])))
        own_ids = np.repeat(ids[used], sizes[used])
        inside = whole_windows(own_counts, width)
        pairs = np.unique(np.rec.fromarrays([window_hashes(own, width)[inside], own_ids[: len(inside)][inside]], names="hash,item"))
        hashes, first = np.unique(pairs["hash"], return_index=True)
        size = min(gram, width) if width == span else width
        found.append(Windows(width, size, np.unique(kept_grams(own, own_counts, size, width)[1]), hashes, np.append(first, len(pairs)), np.ascontiguousarray(pairs["item"])))
    return found


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``; a table of leading bits settles most."""
    table = np.zeros(1 << 16, bool)
    table[known >> np.uint64(48)] = True
    maybe = np.flatnonzero(table[values >> np.uint64(48)])
    at = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
    out = np.zeros(len(values), bool)
    out[maybe[known[at] == values[maybe]]] = True
    return out


def matched(words: np.ndarray, counts: np.ndarray, index: list[Windows]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words are hit, and pairs of (text, item) that share a window."""
    hit, texts, items = np.zeros(len(words), bool), [], []
    for known in index:
        places, grams = kept_grams(words, counts, known.gram, known.width)
        places = places[member(grams, known.fingerprints)]
        inside = whole_windows(counts, known.width)
        if not len(places) or not len(inside):
            continue
        near = np.unique((places[:, None] - np.arange(known.width - known.gram + 1)).ravel())
        near = near[(near >= 0) & (near < len(inside))]
        near = near[inside[near]]
        hashes = window_hashes(words, known.width)[near]
        at = np.minimum(np.searchsorted(known.hashes, hashes), len(known.hashes) - 1)
        same = known.hashes[at] == hashes
        near, at = near[same], at[same]
        hit |= covered(near, known.width, len(words))
        pairs = np.unique(np.stack([np.searchsorted(counts, near, "right") - 1, at]), axis=1)
        sizes = known.first[pairs[1] + 1] - known.first[pairs[1]]
        ends = np.cumsum(sizes)
        within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
        texts.append(np.repeat(pairs[0], sizes))
        items.append(known.items[np.repeat(known.first[pairs[1]], sizes) + within])
    if not texts:
        return hit, np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = np.unique(np.stack([np.concatenate(texts), np.concatenate(items)]), axis=1)
    return hit, pairs[0], pairs[1]


def _passage_finder(shared, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, index = shared.value
        for batch in batches:
            done = 0
            for rows in slices(iter([batch]), text):
                words, counts = hashed_words(rows.field(text))
                hit, texts, items = matched(words, counts, index)
                bits = [np.packbits(hit[a:b]) for a, b in zip(counts[:-1], counts[1:], strict=True)]
                ids = [[names[i] for i in x] for x in np.split(items, np.searchsorted(texts, np.arange(1, len(rows))))]
                earlier = batch.slice(done, len(rows))
                if earlier.column("hits").null_count < len(rows):  # hits of an earlier block of items
                    bits = [a | np.frombuffer(b, np.uint8) for a, b in zip(bits, earlier.column("hits").to_pylist(), strict=True)]
                    ids = [sorted({*a, *b}) for a, b in zip(ids, earlier.column("items").to_pylist(), strict=True)]
                done += len(rows)
                columns = [
                    rows,
                    pa.array([x.tobytes() for x in bits], pa.binary()),
                    pa.array(np.diff(counts), pa.int64()),
                    pa.array([int(np.bitwise_count(x).sum()) for x in bits], pa.int64()),
                    pa.array(ids, pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "hits", "n_words", "n_hit", "items"])

    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, span: int = SPAN, gram: int = GRAM, text: str = "text", item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with the test items whose passages they hold.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A document
    shares a passage with an item if it holds ``span`` consecutive words of it, or all words of an
    item that has fewer.

    Adds ``n_words``, ``n_hit`` (words inside shared passages), ``items`` (ids as text, sorted)
    and ``contaminated``. Null and empty texts have no words and are clean, items without words
    or id match nothing, repeated ids count as one item, and repeated documents are judged one by
    one. Input columns named like a result are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text")).where("id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text") + F.octet_length("id"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = docs.select(packed(docs), *[F.lit(None).cast(kind).alias(name) for name, kind in (("hits", "binary"), ("n_words", "long"), ("n_hit", "long"), ("items", "array<string>"))])
    schema = found.schema
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text", "id"), F.lit(blocks)) == block).toPandas()
        names, ids = np.unique(part["id"].to_numpy(object), return_inverse=True)
        index = indexed_items(pa.array(part["text"], pa.string()), ids.astype(np.int64), span, gram)
        found = found.mapInArrow(_passage_finder(spark.sparkContext.broadcast((names.tolist(), index)), text), schema)
    return unpacked(found.withColumn("contaminated", F.col("n_hit") > 0), ["n_words", "n_hit", "items", "contaminated"])
