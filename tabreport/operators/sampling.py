"""Exact seeded selection of k rows, without sorting the table.

Every row gets a seeded 64-bit hash of its content. The k rows with the
smallest hashes are chosen: a histogram of the hash's top bits (at most 65,536
buckets) locates the bucket holding the k-th row, and only that one bucket is
sorted. Identical rows share a hash; among them the choice does not change the
output. The result depends on the seed and the rows only, never on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def seeded_hash(columns: Sequence[Column], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def flag_k_smallest(df: DataFrame, k: Column, key: Column, flag_col: str,
                    tie_break: Sequence[Column] = ()) -> DataFrame:
    """Add ``flag_col``: true on exactly ``k`` rows, those with the smallest ``key``.

    ``k`` is a column of a one-row table's value (for example a scalar subquery).
    """
    keyed = df.withColumns({"__h": key, "__b": F.shiftright(key, 64 - BUCKET_BITS)})
    hist = keyed.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    # One row per non-empty bucket (at most 2**BUCKET_BITS), so this window is bounded.
    cum = hist.withColumn("__before", F.coalesce(F.sum("__n").over(
        Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    target = cum.filter((F.col("__before") < k) & (k <= F.col("__before") + F.col("__n")))
    t = target.select(F.col("__b").alias("__tb"), (k - F.col("__before")).alias("__need"))
    return _flag(keyed, t, k, flag_col, tie_break)


def _flag(keyed: DataFrame, t: DataFrame, k: Column, flag_col: str,
          tie_break: Sequence[Column]) -> DataFrame:
    tb = t.select("__tb").scalar()
    need = t.select("__need").scalar()
    cols = [c for c in keyed.columns if c not in ("__h", "__b")]
    outside = keyed.filter(tb.isNull() | (F.col("__b") != tb)).withColumn(
        flag_col, F.when(tb.isNull(), k > 0).otherwise(F.col("__b") < tb))
    inside = keyed.filter(F.col("__b") == tb)
    order = [F.col("__h"), *tie_break]
    ranked = inside.withColumn("__r", F.row_number().over(
        Window.partitionBy("__b").orderBy(*order)))
    inside = ranked.withColumn(flag_col, F.col("__r") <= need).drop("__r")
    return outside.unionByName(inside).select(*cols, flag_col)
