"""Carry whole input rows through Arrow functions, whatever their columns are called."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text handed to one round of array work; larger batches are cut at row borders.
SLICE_BYTES = 4 << 20


def packed(df: DataFrame) -> Column:
    """All columns as one struct ``row``, so that no name can clash with a job's own."""
    return F.struct(*[df[f"`{c}`"].alias(c) for c in df.columns]).alias("row")


def with_results(df: DataFrame, results: str) -> StructType:
    """Schema of ``row`` as it stands in ``df``, nullability included, and of ``results`` (as DDL)."""
    return StructType([df.schema["row"], *StructType.fromDDL(results)])


def unpacked(df: DataFrame, results: list[str]) -> DataFrame:
    """The columns of ``row``, then ``results``, which replace input columns of the same name."""
    taken = {c.lower() for c in results}
    kept = [c for c in df.schema["row"].dataType.names if c.lower() not in taken]
    return df.select(*[F.col("row").getField(c).alias(c) for c in kept], *results)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (or binary values) in a row and where each begins; null counts as empty."""
    texts = texts.cast(pa.large_binary() if pa.types.is_binary(texts.type) else pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.StructArray]:
    """The ``row`` structs of ``batches``, cut so that a slice holds about ``size`` bytes of text.

    A row is never split: a longer text is a slice of its own.
    """
    for batch in batches:
        rows = batch.column("row")
        ends = text_bytes(rows.field(text))[1][1:]
        first = 0
        while first < len(rows):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield rows.slice(first, last - first)
            first = last
