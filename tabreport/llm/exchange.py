"""Tell every chunk of a corpus which of its hashed values are also found elsewhere.

A chunk is a few megabytes of documents held by one task. It sends each distinct value once, in
arrays grouped by the leading bits of the hash; the task for those bits compares the arrays of
all chunks and answers with one bit per value. So a value that occurs in a third of all documents
costs one entry per chunk, not one row per document, and nothing is gathered on the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreport.llm.rows import packed

CHUNK_BYTES = 4 << 20
PART_VALUES = 4 << 20

SENT = "part int, chunk long, hashes binary, marks binary"
ANSWER = "part int, chunk long, hashes binary"


def chunked(docs: DataFrame, text: str = "text") -> tuple[DataFrame, int]:
    """Rows dealt at random to chunks of about ``CHUNK_BYTES`` of text, and a number of parts for their words."""
    n, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    chunks = int(max(1, -(-(size + 64 * n) // CHUNK_BYTES)))
    chunk = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(chunks)).alias("chunk")
    return docs.select(chunk, packed(docs)).repartition(chunks, "chunk"), int(max(1, -(-size // (5 * PART_VALUES))))


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that compares each hash, by its leading bits."""
    return (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def shortened(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part and low 32 bits of each hash: half the size to send, with rare false matches."""
    return part_of(hashes, parts) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and which of them occur more than once."""
    ordered = np.sort(values)
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.flatnonzero(new)
    return ordered[first], np.diff(np.append(first, len(ordered))) > 1


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def sent(chunk: int, values: np.ndarray, marks: np.ndarray, parts: int, short: bool) -> pa.Table:
    """Rows for sorted distinct ``values`` (hashes, ``shortened`` or not) with a byte of ``marks`` each."""
    at = np.searchsorted(values >> np.uint64(32) if short else part_of(values, parts), np.arange(parts + 1, dtype=np.uint64))
    low = values.astype(np.uint32 if short else np.uint64)
    full = np.flatnonzero(np.diff(at))
    return pa.table({
        "part": pa.array(full, pa.int32()),
        "chunk": pa.array(np.full(len(full), chunk), pa.int64()),
        "hashes": pa.array([low[at[i] : at[i + 1]].tobytes() for i in full], pa.binary()),
        "marks": pa.array([marks[at[i] : at[i + 1]].tobytes() for i in full], pa.binary()),
    })


def answered(answers: pa.Table, short: bool) -> np.ndarray:
    """The sorted values that a chunk got back, of those that it sent."""
    lists = [np.frombuffer(x, np.uint32 if short else np.uint64).astype(np.uint64) for x in answers["hashes"].to_pylist()]
    if short:
        lists = [x | np.uint64(part << 32) for x, part in zip(lists, answers["part"].to_pylist(), strict=True)]
    return np.sort(np.concatenate(lists)) if lists else np.empty(0, np.uint64)


def found_twice(short: bool, wanted: int = 0):
    """Send back to each chunk those of its values that occur twice or more.

    Mark 1 says that a chunk holds the value more than once. If ``wanted`` is set, some
    chunk must have given the value that mark too.
    """

    def answer(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, np.uint32 if short else np.uint64) for x in table["hashes"].to_pylist()]
        values, marks = np.concatenate(lists), np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8)
        several = np.union1d(distinct(values[marks & 1 > 0])[0], (lambda x: x[0][x[1]])(distinct(values)))
        if wanted:
            several = np.intersect1d(several, values[marks & wanted > 0])
        found = [x[member(x, several)].tobytes() for x in lists]
        return pa.table({"part": table["part"], "chunk": table["chunk"], "hashes": pa.array(found, pa.binary())})

    return answer
