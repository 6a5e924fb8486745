"""Substring dedup: remove every passage of at least ``WINDOW`` words that is found elsewhere.

Each document is cut into blocks of ``BLOCK`` words, which are indexed by hash, and every run of
``BLOCK`` words in any document is looked up in that index. As ``WINDOW >= 2 * BLOCK - 1``, a
repeated window holds a whole block, so no repeat is missed. Around the hits all
``WINDOW``-word windows are then compared by their own hashes, which extends the hits to maximal
repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabreport.llm import exchange
from tabreport.llm.rows import text_bytes, unpacked, with_results
from tabreport.llm.words import NOT_SPACE, covered, whole_windows, window_hashes, word_hashes, word_spans

WINDOW = 35
REPEATED, INDEXED = 1, 2  # marks of a hash


class _Chunk:
    """Words of a chunk's documents and the hashes of their runs."""

    def __init__(self, table: pa.Table, text: str):
        self.rows = table["row"].combine_chunks()
        self.data, self.bounds = text_bytes(self.rows.field(text))
        self.starts, ends, self.counts = word_spans(self.data, self.bounds, NOT_SPACE)
        self.words = word_hashes(self.data, self.starts, ends)

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of all runs of ``width`` words within a document, and their hashes."""
        at = np.flatnonzero(whole_windows(self.counts, width))
        return at, window_hashes(self.words, width)[at]


def _near_hits(chunk: _Chunk, hits: np.ndarray, block: int, window: int, parts: int) -> np.ndarray:
    """Hashes of the windows that hold a run of ``block`` words found among ``hits``."""
    places, hashes = chunk.runs(block)
    at, windows = chunk.runs(window)
    found = np.zeros(len(chunk.words) + 1, np.int64)
    found[places[exchange.member(exchange.shortened(hashes, parts), hits)] + 1] = 1
    total = np.cumsum(found)
    return windows[total[at + window - block + 1] > total[at]]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """Cut each word that lies in a run of ``window`` words which also starts anywhere else.

    Words are separated by ASCII white space and compared unchanged. All copies of a passage are
    cut, those within one document too; runs are judged on the input, not on what is left.
    The white space around kept words stays. Adds ``n_words`` (before) and ``n_removed``. Null
    texts stay null and have no words; texts of under ``window`` words are never cut.
    Two different runs are taken for one only if 64-bit hashes collide.
    """
    block = (window + 1) // 2
    chunks, parts = exchange.chunked(docs, text)

    def send_blocks(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        chunk = _Chunk(table, text)
        places, hashes = chunk.runs(block)
        hashes = exchange.shortened(hashes, parts)
        values, several = exchange.distinct(hashes)
        marks = several.astype(np.uint8) * REPEATED
        document = np.searchsorted(chunk.counts, places, "right") - 1
        marks[np.searchsorted(values, hashes[(places - chunk.counts[document]) % block == 0])] |= INDEXED
        return exchange.sent(key[0].as_py(), values, marks, parts, short=True)

    def send_windows(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        near = _near_hits(_Chunk(table, text), exchange.answered(answers, short=True), block, window, parts)
        values, several = exchange.distinct(near)
        return exchange.sent(key[0].as_py(), values, several.astype(np.uint8) * REPEATED, parts, short=False)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table, text)
        at, hashes = chunk.runs(window)
        gone = covered(at[exchange.member(hashes, exchange.answered(answers, short=False))], window, len(chunk.words))
        rows = chunk.rows
        if gone.any():
            # A word goes with the space up to the next word of its text.
            last = np.append(chunk.starts[1:], len(chunk.data))
            ends = chunk.counts[1:][np.diff(chunk.counts) > 0]
            last[ends - 1] = chunk.bounds[1:][np.diff(chunk.counts) > 0]
            change = np.zeros(len(chunk.data) + 1, np.int8)
            np.add.at(change, chunk.starts[gone], 1)
            np.add.at(change, last[gone], -1)
            kept = np.cumsum(change[:-1]) == 0
            offsets = np.concatenate(([0], np.cumsum(kept)))[chunk.bounds]
            texts = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(chunk.data[kept]))
            texts = pa.compute.if_else(rows.field(text).is_null(), None, texts)
            rows = pa.StructArray.from_arrays([texts.cast(f.type) if f.name == text else rows.field(f.name) for f in rows.type], fields=list(rows.type))
        removed = np.concatenate(([0], np.cumsum(gone)))[chunk.counts]
        return pa.table({"row": rows, "n_words": np.diff(chunk.counts), "n_removed": np.diff(removed)})

    by_chunk = chunks.groupBy("chunk")
    blocks = by_chunk.applyInArrow(send_blocks, exchange.SENT).groupBy("part").applyInArrow(exchange.found_twice(True, INDEXED), exchange.ANSWER)
    windows = by_chunk.cogroup(blocks.groupBy("chunk")).applyInArrow(send_windows, exchange.SENT).groupBy("part").applyInArrow(exchange.found_twice(False), exchange.ANSWER)
    schema = with_results(chunks, "n_words long, n_removed long")
    return unpacked(by_chunk.cogroup(windows.groupBy("chunk")).applyInArrow(cut, schema), ["n_words", "n_removed"])
