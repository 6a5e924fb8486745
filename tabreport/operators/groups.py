"""Per-category statistics, shares, a TOTAL row and the category ranking.

Group keys are compared exactly (case, spaces and Unicode form matter) and a
null key is its own group. Medians are exact (the mean of the two middle values
for an even count) unless ``accuracy`` is given, which selects ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tabreport.operators.quantiles import exact_medians, join_groups

TOTAL_LABEL = "TOTAL"


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)
            and f.name not in exclude]


def _measures(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    out = [F.count(F.lit(1)).cast("long").alias("row_count")]
    for c in columns:
        total = F.coalesce(F.sum(c), F.lit(0)).cast("long" if _integral(df, c) else "double")
        out += [total.alias(f"{c}_sum"), F.avg(c).cast("double").alias(f"{c}_mean")]
    return out


def group_stats(df: DataFrame, by: Sequence[str], columns: Sequence[str],
                accuracy: int | None = None) -> DataFrame:
    """row_count, then X_sum (0 when no value), X_mean and X_median for each column.

    Without ``by`` there is one row, for the whole table.
    """
    measures = _measures(df, columns)
    if accuracy:
        measures += [F.percentile_approx(c, 0.5, accuracy).cast("double").alias(f"{c}_median") for c in columns]
    stats = df.groupBy(*by).agg(*measures)
    if columns and not accuracy:
        stats = join_groups(stats, exact_medians(df, columns, by), by)
    return stats.select(*by, "row_count", *[f"{c}_{m}" for c in columns for m in ("sum", "mean", "median")])


def _integral(df: DataFrame, c: str) -> bool:
    return df.schema[c].dataType.typeName() in ("long", "integer", "short", "byte")


def category_stats(df: DataFrame, key: str = "Categoria", columns: Sequence[str] | None = None,
                   accuracy: int | None = None) -> DataFrame:
    """Row count and sum, mean and median of every numeric column per category."""
    if key not in df.columns:
        raise ValueError(f"category column {key!r} is not in the table")
    if columns is None:
        columns = numeric_columns(df, exclude=[key])
    return group_stats(df, [key], columns, accuracy)


def with_share(groups: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``share``: each group's rows over all rows (of the same ``within``), as a fraction.

    The total is a window over the grouped rows, one per category, so it is
    bounded by the number of groups, not by the table.
    """
    total = F.sum("row_count").over(Window.partitionBy(*within))
    return groups.withColumn("share", F.try_divide(F.col("row_count"), total).cast("double"))


def category_share(df: DataFrame, key: str = "Categoria") -> DataFrame:
    groups = df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    return with_share(groups)


def _ordered(df: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    first = [*within, key, "is_total", "row_count", "share"]
    return df.select(*first, *[c for c in df.columns if c not in first])


def with_total_row(stats: DataFrame, key: str = "Categoria", within: Sequence[str] = ()) -> DataFrame:
    """Group rows (``is_total`` false) plus a TOTAL row that sums every numeric
    column over the groups, means and medians included; one for each value of ``within``."""
    groups = with_share(stats, within).withColumn("is_total", F.lit(False))
    numeric = [c for c in groups.columns if c not in (key, "is_total", *within)]
    sums = groups.groupBy(*within).agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast(groups.schema[c].dataType).alias(c) for c in numeric])
    total = sums.select(*within, F.lit(TOTAL_LABEL).alias(key), F.lit(True).alias("is_total"), *numeric)
    return _ordered(groups.unionByName(total), key, within)


def pooled_total_row(df: DataFrame, key: str = "Categoria", columns: Sequence[str] | None = None,
                     accuracy: int | None = None) -> DataFrame:
    """Group rows plus a TOTAL row of whole-table statistics."""
    if columns is None:
        columns = numeric_columns(df, exclude=[key])
    groups = with_share(group_stats(df, [key], columns, accuracy)).withColumn("is_total", F.lit(False))
    total = group_stats(df, [], columns, accuracy).withColumns({
        key: F.lit(TOTAL_LABEL), "is_total": F.lit(True), "share": F.lit(1.0)})
    return _ordered(groups.unionByName(total), key)


def category_ranking(with_total: DataFrame, key: str = "Categoria", within: Sequence[str] = ()) -> DataFrame:
    """Groups by row count descending (ties by key, null last), TOTAL last, with ``pos``.

    The window runs over the grouped rows only, one per category.
    """
    order = [F.col("is_total").asc(), F.col("row_count").desc(), F.col(key).asc_nulls_last()]
    ranked = with_total.withColumn("pos", F.row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("int"))
    return ranked.select("pos", *with_total.columns)
