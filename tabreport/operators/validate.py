"""Validation rules that report rows, and the cleaning steps that remove rows.

Rules only report: flagged rows stay in the table unless the empty-row or
duplicate-row cleaning removes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = ("duplicate_ids", "age_out_of_range", "invalid_income", "incomplete_rows")


def any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns], F.lit(False))


def all_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in columns], F.lit(True))


def duplicate_keys(df: DataFrame, key: str = "ID", count_col: str = "ids_in_group") -> DataFrame:
    """Every row whose key is shared with another row (nulls equal), with the group size.

    Group sizes come from one aggregate; only keys that repeat are joined back,
    null-safely. A very frequent key lands in one shuffle partition, which
    adaptive execution splits (skew join) or avoids (broadcast when small).
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)
    counts = counts.withColumnRenamed(key, "__key")
    joined = df.join(counts, df[key].eqNullSafe(counts["__key"]), "inner")
    return joined.select(*[df[c] for c in df.columns], F.col(count_col))


def out_of_range(df: DataFrame, column: str = "Edad", low: float = 0, high: float = 120) -> DataFrame:
    """Rows whose value lies outside [low, high]; the bounds and nulls pass."""
    c = F.col(column)
    return df.filter((c < F.lit(low)) | (c > F.lit(high)))


def non_positive(df: DataFrame, column: str = "Ingreso_Mensual") -> DataFrame:
    """Rows whose value is null or at most 0."""
    c = F.col(column)
    return df.filter(c.isNull() | (c <= F.lit(0)))


def incomplete(df: DataFrame) -> DataFrame:
    """Rows with a null in any column."""
    return df.filter(any_null(df.columns))


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows in which every column is null."""
    return df.filter(~all_null(df.columns))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each identical row (nulls equal); a hash aggregate with
    map-side combining, so a row repeated many times costs one row per task."""
    return df.dropDuplicates()


def clean(df: DataFrame) -> DataFrame:
    return drop_duplicate_rows(drop_empty_rows(df))


def validation_summary(df: DataFrame, key: str = "ID", age: str = "Edad",
                       income: str = "Ingreso_Mensual") -> DataFrame:
    """One row per rule in fixed order: ``pos``, ``rule``, ``status``, ``violations``.

    Counts come from two aggregates (key group sizes, and one pass of
    ``count_if``); a rule whose column is absent reports OK with 0.
    """
    zero = F.lit(0).cast("long")
    cols = set(df.columns)
    age_bad = ((F.col(age) < 0) | (F.col(age) > 120)) if age in cols else None
    income_bad = (F.col(income).isNull() | (F.col(income) <= 0)) if income in cols else None
    flat = df.agg(
        (F.count_if(age_bad) if age_bad is not None else zero).alias("age_out_of_range"),
        (F.count_if(income_bad) if income_bad is not None else zero).alias("invalid_income"),
        F.count_if(any_null(df.columns)).alias("incomplete_rows"),
    )
    if key in cols:
        sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        dup = sizes.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), zero)
                        .alias("duplicate_ids"))
        flat = flat.crossJoin(dup)
    else:
        flat = flat.withColumn("duplicate_ids", zero)
    stacked = flat.select(F.stack(
        F.lit(4),
        F.lit(1), F.lit("duplicate_ids"), F.col("duplicate_ids").cast("long"),
        F.lit(2), F.lit("age_out_of_range"), F.col("age_out_of_range").cast("long"),
        F.lit(3), F.lit("invalid_income"), F.col("invalid_income").cast("long"),
        F.lit(4), F.lit("incomplete_rows"), F.col("incomplete_rows").cast("long"),
    ).alias("pos", "rule", "violations"))
    return stacked.select(
        F.col("pos").cast("int"), "rule",
        F.when(F.col("violations") == 0, F.lit("OK")).otherwise(F.lit("FAIL")).alias("status"),
        "violations")
