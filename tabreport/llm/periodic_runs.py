"""Periodic runs: stretches of words that repeat with one period several times over.

The suffixes of a text that share words form the intervals of an LCP tree. Going up the tree, an
interval holds the sorted places where its passage begins, each with its left-word class (the word
before it). Two neighbouring places that first meet in an interval are followed by different words
where the passage ends; if their left words differ too, they are a maximal pair. A maximal pair
whose passage is at least ``copies - 1`` times as long as its distance is a run: it begins at the
first place, its period is the distance, and it can't be extended. Any shorter period would put
another place between the two, so the period is the smallest one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreport.llm.rows import packed, slices, text_bytes, unpacked, with_results
from tabreport.llm.words import NOT_SPACE, mixed, word_hashes, word_spans

MIN_WORDS = 6
MIN_COPIES = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts ``keys``, where each group of equal ones begins in it, and its size."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(keys) else np.empty(0, np.int64)
    return order, first, np.diff(np.append(first, len(keys)))


def repeated_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that share ``least`` words or more with the next place in the list, and how many they share.

    Places are sorted so that those with the same words stand together; each doubles the compared
    length as long as others share it. A place that shares less than ``least`` words with the next
    one gets 0. No word may be shared by the last place.
    """
    n = len(words)
    order, first, sizes = _groups(words)
    rank = np.empty(n, np.int32)
    rank[order] = np.repeat(first, sizes)
    levels = [rank]
    going = order[np.repeat(sizes > 1, sizes)]
    while len(going):
        width = 1 << (len(levels) - 1)
        order, first, sizes = _groups(levels[-1][going].astype(np.int64) * n + levels[-1][going + width])
        going = going[order]
        # A group keeps its first place in the whole order; its parts follow one after another.
        old = levels[-1][going]
        parent = np.concatenate(([0], np.flatnonzero(old[1:] != old[:-1]) + 1))
        begin = np.repeat(parent, np.diff(np.append(parent, len(old))))
        rank = levels[-1].copy()
        rank[going] = old + np.repeat(first, sizes) - begin
        levels.append(rank)
        going = going[np.repeat(sizes > 1, sizes)]
    order = np.empty(n, np.int64)
    order[levels[-1]] = np.arange(n)
    near = levels[min(least.bit_length(), len(levels)) - 1]
    left, right = order[:-1], order[1:]
    at = np.flatnonzero(near[left] == near[right])
    left, right, shared = left[at], right[at], np.zeros(len(at), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][left + shared] == levels[k][right + shared]
        shared += same << k
    lengths = np.zeros(n, np.int64)
    lengths[at] = np.where(shared >= least, shared, 0)
    kept = lengths > 0
    kept[1:] |= kept[:-1].copy()
    return order[kept], lengths[kept]


def _joined(lists: list[list[int]], shared: int, left: list[int], copies: int, words: int, found: list[tuple[int, int, int]]) -> list[int]:
    """Merge the sorted places of sub-intervals into the largest list; note the runs among places that meet."""
    lists.sort(key=len)
    base = lists.pop()
    for places in reversed(lists):
        # Where each new place goes, and its neighbours from other sub-intervals.
        inserted = [bisect_left(base, x) for x in places]
        for i, (x, at) in enumerate(zip(places, inserted, strict=True)):
            pairs = []
            if at and not (i and inserted[i - 1] == at):
                pairs.append((base[at - 1], x))
            if at < len(base) and not (i + 1 < len(places) and inserted[i + 1] == at):
                pairs.append((x, base[at]))
            for a, b in pairs:
                if (b - a) * (copies - 1) <= shared and shared + b - a >= words and left[a] != left[b]:
                    found.append((a, shared + b - a, b - a))
        if len(places) < 50:
            for x, at in zip(reversed(places), reversed(inserted), strict=True):
                base.insert(at, x)
        else:
            base += places
            base.sort()
    return base


def find_runs(words: np.ndarray, copies: int, least: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in ``words``, by start and period; a value found once ends each text."""
    # length = shared + period >= least and shared >= (copies - 1) * period
    shortest = max(copies - 1, -(-least * (copies - 1) // copies))
    places, lengths = repeated_suffixes(words, shortest)
    if not len(places):
        return []
    before = np.concatenate((words[-1:], words[:-1])).tolist()
    found: list[tuple[int, int, int]] = []
    # Open intervals from the outside in: shared words, and the places of their sub-intervals so far.
    stack: list[tuple[int, list[list[int]]]] = []
    for place, shared in zip(places.tolist(), lengths.tolist(), strict=True):
        part = [place]
        while stack and stack[-1][0] > shared:
            length, parts = stack.pop()
            parts.append(part)
            part = _joined(parts, length, before, copies, least, found)
        if stack and stack[-1][0] == shared:
            stack[-1][1].append(part)
        elif shared:
            stack.append((shared, [part]))
    return sorted(found, key=lambda x: (x[0], x[2]))


def _found(texts: pa.Array, copies: int, least: int) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and each text without the words that a run repeats."""
    data, bounds = text_bytes(texts)
    starts, ends, counts = word_spans(data, bounds, NOT_SPACE)
    # Words count as equal within one text only, and a value of its own closes each text.
    place = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(counts))
    words = mixed(word_hashes(data, starts, ends) + place * np.uint64(0x9E3779B97F4A7C15))
    words = np.insert(words, counts[1:], mixed(np.arange(1, len(texts) + 1, dtype=np.uint64) << np.uint64(40)))
    first = counts[:-1] + np.arange(len(texts))
    runs = np.array(find_runs(words, copies, least), np.int64).reshape(-1, 3)
    owner = np.searchsorted(first, runs[:, 0], "right") - 1
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    runs[:, 0] -= first[owner]
    raw, left = data.tobytes(), []
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        kept = raw[a:b].split()
        if offsets[i] < offsets[i + 1]:
            stay = np.ones(len(kept), bool)
            for start, length, period in runs[offsets[i] : offsets[i + 1]].tolist():
                stay[start + period : start + length] = False
            kept = [kept[j] for j in np.flatnonzero(stay).tolist()]
        left.append(b" ".join(kept))
    fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in runs.T], fields=list(RUN))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields), pa.array(left, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, copies: int = MIN_COPIES, least: int = MIN_WORDS, text: str = "text") -> DataFrame:
    """Find every periodic run of words in each whole text, and the text without the repeats.

    Words are separated by ASCII white space and compared unchanged. A run is a stretch of at least
    ``least`` words and ``copies`` times its smallest period that can't be extended on either side.
    Adds ``runs`` (start as a word number from 0, length and period in words, sorted by start, then
    period) and ``collapsed``: the words that stay when of every run only the first period is kept,
    joined by one space. Null texts and those without words have no runs and collapse to an empty
    text. Input columns named like a result are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text):
            yield pa.RecordBatch.from_arrays([rows, *_found(rows.field(text), copies, least)], names=["row", "runs", "collapsed"])

    whole = docs.select(packed(docs))
    schema = with_results(whole, "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return unpacked(whole.mapInArrow(run, schema), ["runs", "collapsed"])


def describe_runs(docs: DataFrame) -> DataFrame:
    """For each document the number of its runs, the one with most copies, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("copies"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
