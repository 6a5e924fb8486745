"""Pack documents into training sequences of a fixed number of tokens by vector best fit.

A piece of text asks for three capacities of a sequence: tokens, documents and attention cost
(the square of its length). Pieces are placed longest first, each into the open sequence that
meets all three and, by the chosen rule, leaves the least weighted residual or is best aligned
with what the piece asks for.

Pieces are dealt to groups at random and each group is packed by itself, so memory is bounded and
no key can be hot; a group leaves at most about one sequence partly filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreport.llm.encoding import text_encoder
from tabreport.llm.rows import packed, slices, unpacked, with_results

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 16_384
# Weights of tokens, documents and attention cost when open sequences are compared.
WEIGHTS = (1.0, 0.0, 0.0)


def _cutter(tokenizer: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for rows in slices(batches, "text"):
            ids, before = encoder.encode(rows.field("text"), end_id)
            lengths, raw = np.diff(before), ids.tobytes()
            number = -(-lengths // size)
            of = np.repeat(np.arange(len(rows)), number)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
            start, length = piece * size, np.minimum(size, lengths[of] - piece * size)
            begin = 4 * (before[of] + start)
            found = [raw[a:b] for a, b in zip(begin.tolist(), (begin + 4 * length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([rows.field("rest").take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(found, pa.binary())], names=["row", "piece", "start", "length", "ids"])

    return run


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, text: str = "text") -> DataFrame:
    """Token ids of every document, closed by ``end_id``, in pieces of at most ``size`` ids.

    Only longer documents are cut; all their pieces but the last are full. The text column is
    replaced by ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit). A null text counts as empty and gives the end id alone.
    """
    rest = docs.drop(text)
    row = packed(rest) if rest.columns else F.struct(F.lit(None).cast("string").alias("piece")).alias("row")
    schema = with_results(docs.select(row), "piece int, start long, length long, ids binary")
    source = docs.select(F.struct(row.alias("rest"), docs[f"`{text}`"].cast("string").alias("text")).alias("row"))
    return unpacked(source.mapInArrow(_cutter(tokenizer, size, end_id), schema), ["piece", "start", "length", "ids"])


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float] = WEIGHTS, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length.

    ``rule``: "norm" takes the sequence with the least weighted residual after the piece is placed,
    "dot" the one whose residual has the largest weighted dot product with the piece's demands.
    """
    room, scale = np.array(capacity, np.int64), np.array(weights) / np.square(np.array(capacity, float))
    demands = np.stack([lengths, np.ones_like(lengths), lengths * lengths])
    if (demands > room[:, None]).any():
        raise ValueError("a piece is larger than a sequence's capacity")
    left = np.empty((3, len(lengths)), np.int64)
    names = np.empty(len(lengths), np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    least, opened, used = (lengths.min() if len(lengths) else 0), 0, 0
    for i in np.argsort(-lengths, kind="stable"):
        need = demands[:, i]
        fits = np.flatnonzero((left[0, :opened] >= need[0]) & (left[1, :opened] >= 1) & (left[2, :opened] >= need[2]))
        if len(fits):
            rest = left[:, fits]
            at = fits[np.argmin(scale @ np.square(rest - need[:, None])) if rule == "norm" else np.argmax((scale * need) @ rest)]
        else:
            at, left[:, opened], names[opened] = opened, room, used
            opened, used = opened + 1, used + 1
        sequence[i], offset[i] = names[at], room[0] - left[0, at]
        left[:, at] -= need
        if left[0, at] < least or not left[1, at]:  # nothing more fits: the last open one takes its place
            opened -= 1
            left[:, at], names[at] = left[:, opened], names[opened]
    return sequence, offset


def pack_pieces(pieces: DataFrame, groups: int, size: int = SEQUENCE_TOKENS, documents: int | None = None, attention: int | None = None, weights: tuple[float, float, float] = WEIGHTS, rule: str = "norm") -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences are filled from 0 without gaps.

    No sequence holds over ``size`` tokens, ``documents`` pieces or ``attention`` summed squares of
    lengths (by default as many as ``size`` tokens can have). ``pieces`` needs ``length``, from 1
    to ``size``; other columns stay. An empty table gives an empty one.
    """
    capacity = (size, documents or size, attention or size * size)

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = table.column("row").combine_chunks()
        sequence, offset = best_fit(rows.field("length").to_numpy(zero_copy_only=False), capacity, weights, rule)
        return pa.table({"row": rows, "sequence_id": sequence + (key[0].as_py() << 32), "offset": offset})

    dealt = pieces.select(packed(pieces), F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("group"))
    schema = dealt.select("row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return unpacked(dealt.groupBy("group").applyInArrow(pack, schema), ["sequence_id", "offset"])


def packing_groups(docs: DataFrame, size: int = SEQUENCE_TOKENS, text: str = "text", group_pieces: int = GROUP_PIECES) -> int:
    """Groups of about ``group_pieces`` at most: a text has no more pieces than one per ``size`` bytes, and one."""
    n, length = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    return max(1, -(-(n + length // size) // group_pieces))
