"""Near-duplicate documents by order MinHash sketches, verified by banded alignment.

Each text is a sequence of five-word k-mers, labelled with the number of earlier occurrences. For
each of ``SKETCHES`` hash functions the two least k-mers are taken and kept in text order, so
texts agree on a sketch only if they share k-mers in the same order. Texts with a common sketch
are compared by aligning their words: first with the least of them, which links most copies, then
with each other unless links already join them. Links join texts to classes.

A pair with a k-mer similarity of 0.8 shares a given sketch with probability 0.64 and misses all
16 of them once in 10 million times; at 0.6 it is once in 1,300.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreport.llm.components import components
from tabreport.llm.exchange import distinct, member
from tabreport.llm.rows import packed, slices, text_bytes, unpacked
from tabreport.llm.staging import staged
from tabreport.llm.words import NOT_SPACE, mixed, powers, whole_windows, window_hashes, word_hashes, word_spans

KMER = 5
SKETCHES = 16
SIMILARITY = 0.8
STEP = 256  # words aligned at least before the band moves on
# Texts of a group are compared in blocks of so many bytes; a text counts as TEXT_BYTES more than its words.
BLOCK_BYTES = 16 << 20
TEXT_BYTES = 32 << 10
WORD_BINS = 1024
MULTIPLIERS = np.random.default_rng(20240701).integers(1, 2**62, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LAST = np.iinfo(np.uint64).max


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts)
    starts, ends, counts = word_spans(data, bounds, NOT_SPACE)
    return word_hashes(data, starts, ends), counts


def text_hashes(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One hash of the word sequence of each text; texts without words have 0."""
    power, inverse = powers(len(words) + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * power[: len(words)], dtype=np.uint64)))
    sizes = np.diff(counts)
    return np.where(sizes > 0, mixed((total[counts[1:]] - total[counts[:-1]]) * inverse[counts[:-1]] + mixed(sizes.astype(np.uint64))), np.uint64(0))


def labelled_kmers(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's k-mers with their occurrence numbers, and the k-mers before each text.

    A text of fewer than ``KMER`` words, but not none, has its whole word sequence as the only one.
    """
    sizes = np.diff(counts)
    inside = np.flatnonzero(whole_windows(counts, KMER))
    short = np.flatnonzero((sizes > 0) & (sizes < KMER))
    hashes = np.concatenate((window_hashes(words, KMER)[inside], text_hashes(words, counts)[short]))
    if len(short):
        hashes = hashes[np.argsort(np.concatenate((inside, counts[short])), kind="stable")]
    number = np.where(sizes >= KMER, sizes - KMER + 1, sizes > 0)
    first = np.concatenate(([0], np.cumsum(number)))
    own = mixed(hashes + mixed(np.repeat(np.arange(len(sizes), dtype=np.uint64), number)))
    values, several = distinct(own)
    if several.any():
        again = np.flatnonzero(member(own, values[several]))
        order = again[np.argsort(own[again], kind="stable")]
        new = np.concatenate(([True], own[order][1:] != own[order][:-1]))
        earlier = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        hashes[order] = np.where(earlier > 0, mixed(hashes[order] + mixed(earlier.astype(np.uint64))), hashes[order])
    return hashes, first


def order_sketches(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """(texts, sketches): the two least k-mers under each hash function, in text order; 0 without words."""
    hashes, first = labelled_kmers(words, counts)
    sizes = np.diff(first)
    full = np.flatnonzero(sizes)
    out = np.zeros((len(sizes), SKETCHES), np.uint64)
    if not len(full):
        return out
    begin, text = first[full], np.repeat(np.arange(len(full)), sizes[full])
    for j, multiplier in enumerate(MULTIPLIERS):
        ranks = hashes * multiplier
        places = []
        for _ in range(2):
            least = np.flatnonzero(ranks == np.minimum.reduceat(ranks, begin)[text])
            place = np.empty(len(full), np.int64)
            place[text[least[::-1]]] = least[::-1]
            places.append(place)
            ranks[place] = LAST
        early, late = np.minimum(*places), np.maximum(*places)
        out[full, j] = mixed(mixed(hashes[early] + np.uint64(j)) + hashes[late])
    return out


def aligned_words(a: np.ndarray, b: np.ndarray, band: int | None = None) -> int:
    """Words of the longest common subsequence of ``a`` and ``b``, or of one that stays near the diagonal.

    One bit per word of ``a`` holds a row of the alignment; each word of ``b`` updates all bits at
    once. With a ``band``, words further apart than that many places beyond the difference in
    length may be left out.
    """
    band = max(len(a), len(b)) if band is None else band
    same = min(len(a), len(b))
    differ = np.flatnonzero(a[:same] != b[:same])
    head = int(differ[0]) if len(differ) else same
    a, b, same = a[head:], b[head:], same - head
    differ = np.flatnonzero(a[len(a) - same :][::-1] != b[len(b) - same :][::-1])
    tail = int(differ[0]) if len(differ) else same
    a, b = a[: len(a) - tail].tolist(), b[: len(b) - tail].tolist()
    low, high = min(0, len(a) - len(b)) - band, max(0, len(a) - len(b)) + band
    first = last = row = found = 0
    step = max(STEP, high - low)
    for at in range(0, len(b), step):
        upto = min(len(b), at + step)
        new_first, new_last = max(first, min(len(a), at + low)), max(last, min(len(a), upto + high))
        gone = new_first - first
        found += gone - (row & ((1 << gone) - 1)).bit_count()
        row = row >> gone | ((1 << new_last - last) - 1) << (last - new_first)
        first, last = new_first, new_last
        places: dict[int, int] = {}
        for i, word in enumerate(a[first:last]):
            places[word] = places.get(word, 0) | 1 << i
        full = (1 << last - first) - 1
        for word in b[at:upto]:
            if word in places:
                match = row & places[word]
                row = (row + match | row - match) & full
    return head + tail + found + (last - first) - row.bit_count()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the longer text's words that align with the other's; below ``SIMILARITY`` it may be too low.

    Words that align are shifted by what is left out before them. Where enough words align, the shorter
    text leaves out ``band`` words at most, so none is shifted further beyond the difference in length.
    """
    longer, shorter = max(len(a), len(b)), min(len(a), len(b))
    if shorter < SIMILARITY * longer:
        return 0.0
    return aligned_words(a, b, band=shorter - int(SIMILARITY * longer)) / longer


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches, "text"):
        words, counts = hashed_words(rows.field("text"))
        sketches = order_sketches(words, counts).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, sketches.size + 1, SKETCHES), pa.int32()), pa.array(sketches.ravel()))
        yield pa.RecordBatch.from_arrays([rows.field("key"), pa.array(text_hashes(words, counts).view(np.int64)), lists], names=["key", "node", "sketches"])


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches, "text"):
        words, counts = hashed_words(rows.field("text"))
        short = (words >> np.uint64(32)).astype(np.uint32)
        lists = [short[a:b].tobytes() for a, b in zip(counts[:-1], counts[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(text_hashes(words, counts).view(np.int64)), pa.array(lists, pa.binary())], names=["node", "words"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["words"].to_pylist(), batch["other"].to_pylist(), strict=True)
        alike = [similarity(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) >= SIMILARITY for a, b in pairs]
        yield pa.RecordBatch.from_arrays([batch["node"], batch["leader"], pa.array(alike, pa.bool_())], names=["node", "leader", "alike"])


def _led(members: DataFrame) -> DataFrame:
    """Members of groups of two texts or more, with the least text of their group."""
    groups = members.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    return members.join(groups.select("band", "leader"), "band").where("node <> leader")


def unlinked_pairs_alike(roots: np.ndarray, parts: np.ndarray, texts: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of alike texts that join different ``roots``; texts that pairs already join are not compared.

    If the texts are of two ``parts``, only those of different parts are compared. Texts can't align
    more words than they have in common, so most pairs are ruled out by their words counted in bins.
    """
    sizes, roots, found = np.array([len(x) for x in texts]), np.unique(roots, return_inverse=True)[1], []
    bins = np.stack([np.bincount(x % WORD_BINS, minlength=WORD_BINS).astype(np.int32) for x in texts])
    within = (parts == parts[0]).all()
    for i in range(len(texts) - 1):
        longer, shorter = np.maximum(sizes[i], sizes[i + 1 :]), np.minimum(sizes[i], sizes[i + 1 :])
        rest = np.flatnonzero((roots[i + 1 :] != roots[i]) & (within | (parts[i + 1 :] != parts[i])) & (shorter / longer >= SIMILARITY))
        common = np.minimum(bins[i], bins[i + 1 + rest]).sum(axis=1)
        for k in (i + 1 + rest[common / longer[rest] >= SIMILARITY]).tolist():
            if roots[k] != roots[i] and similarity(texts[i], texts[k]) >= SIMILARITY:
                found.append((i, k))
                roots[roots == roots[k]] = roots[i]
    return found


def _block_links(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    nodes, parts = table["node"].to_numpy(), table["part"].to_numpy()
    if key[1] != key[2] and (parts == parts[0]).all():  # the other part is empty
        return pa.table({"a": nodes[:0], "b": nodes[:0]})
    texts = [np.frombuffer(x, np.uint32) for x in table["words"].to_pylist()]
    pairs = np.array(unlinked_pairs_alike(table["root"].to_numpy(), parts, texts), np.int64).reshape(-1, 2)
    return pa.table({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})


def near_duplicate_links(docs: DataFrame, sketches: DataFrame, text: str) -> DataFrame:
    """Links (``a``, ``b``) that join all texts that are alike and share a sketch; ``sketches``: ``node`` and its ``sketches``."""
    texts = sketches.where("node <> 0").groupBy("node").agg(F.first("sketches").alias("sketches"))
    led = staged(_led(texts.select("node", F.explode("sketches").alias("band"))), "near-duplicate-groups")
    named = led.select("node").union(led.select(F.col("leader"))).distinct()
    source = docs.select(F.struct(F.col(text).cast("string").alias("text")).alias("row"))
    lists = source.mapInArrow(_word_lists, "node long, words binary").join(named, "node", "leftsemi").groupBy("node").agg(F.first("words").alias("words"))
    words = staged(lists.withColumn("size", F.octet_length("words")), "near-duplicate-words")
    pairs = led.select("node", "leader").distinct().join(words, "node").join(words.select(F.col("node").alias("leader"), F.col("words").alias("other")), "leader")
    judged = pairs.select("node", "leader", "words", "other").mapInArrow(_alike, "node long, leader long, alike boolean")
    roots = components(judged.where("alike").select(F.col("node").alias("a"), F.col("leader").alias("b")))

    # The least text of a group is done; the others are compared where links don't join them all.
    rooted = led.select("node", "band").join(roots, "node", "left").join(words.select("node", "size"), "node")
    rooted = staged(rooted.select("node", "band", F.coalesce("root", "node").alias("root"), "size"), "near-duplicate-roots")
    number = F.ceil(F.sum(F.col("size") + TEXT_BYTES) / BLOCK_BYTES).cast("int")
    several = rooted.groupBy("band").agg(number.alias("parts"), F.min("root").alias("least"), F.max("root").alias("last")).where("least < last")
    dealt = rooted.join(several.select("band", "parts"), "band").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    dealt = dealt.select("node", "root", "band", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    blocks = dealt.join(words.select("node", "words"), "node").groupBy("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(blocks.applyInArrow(_block_links, "a long, b long"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``node`` (hash of its word sequence), ``root`` and ``class_id``.

    Documents are in one class if they are linked by texts of which at least 80 % of the longer's
    words align with the other's. ``root``, the least node of the class, tells classes apart even if keys
    are null or repeated. ``class_id`` is the least key in the class, null keys aside.
    Texts with the same words are one node. Null and empty texts have ``node`` 0, resemble nothing
    and have their own key as class. ``docs`` is read more than once.
    """
    source = docs.select(F.struct(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).alias("row"))
    kind = docs.schema[key].dataType.simpleString()
    sketches = staged(source.mapInArrow(_sketches, f"key {kind}, node long, sketches array<long>"), "near-duplicate-sketches")
    roots = components(near_duplicate_links(docs, sketches, text))
    keys = sketches.select("key", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Written first: a join with a stored table can split a class that holds many documents.
    least = staged(keys.where("node <> 0").groupBy("root").agg(F.min("key").alias("class_id")), "near-duplicate-class-ids")
    joined = keys.join(least, "root", "left")
    return joined.select(F.col("key").alias(key), "node", "root", F.when(F.col("node") == 0, F.col("key")).otherwise(F.col("class_id")).alias("class_id"))


def _with_node(text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text):
            yield pa.RecordBatch.from_arrays([rows, pa.array(text_hashes(*hashed_words(rows.field(text))).view(np.int64))], names=["row", "node"])

    return run


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the least key of each class; null and empty texts all stay."""
    classes = near_duplicate_classes(docs, key, text).where("node <> 0")
    order = F.struct(F.col(key).isNull(), F.col(key))
    kept = classes.groupBy("root").agg(F.min_by("node", order).alias("node")).select("node")
    hashed = docs.select(packed(docs)).mapInArrow(_with_node(text), docs.select(packed(docs), F.lit(0).cast("long").alias("node")).schema)
    own = F.struct(F.col("row").getField(key).isNull(), F.col("row").getField(key))
    chosen = hashed.join(kept, "node", "leftsemi").groupBy("node").agg(F.min_by("row", own).alias("row"))
    return unpacked(chosen.select("row").union(hashed.where("node = 0").select("row")), [])
