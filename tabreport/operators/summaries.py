"""Group summaries: revenue per key, product totals, top-k.

Each summary is a single hash aggregate, so map-side partial aggregation
absorbs hot keys (one product or region may carry a large share of lines)
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreport.operators.quantiles import materialize


def revenue_measures(revenue: str = "revenue") -> list[Column]:
    """Lines, total of non-null revenue (0 when none) and its mean (null when none)."""
    r = F.col(revenue)
    return [
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(r), F.lit(0.0)).cast("double").alias("revenue_total"),
        F.avg(r).alias("revenue_avg"),
    ]


def revenue_by(df: DataFrame, keys: Sequence[str], revenue: str = "revenue") -> DataFrame:
    """Revenue measures per distinct key; null keys form their own group."""
    return df.groupBy(*keys).agg(*revenue_measures(revenue))


def revenue_subtotals(df: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Sums per distinct combination of ``keys``, stored once, from which :func:`subtotals_by` takes summaries.

    ``extra`` aggregates follow; ``quantity_sum`` is there if the lines have a quantity.
    """
    quantity = [F.sum("quantity").alias("quantity_sum")] if "quantity" in df.columns else []
    return materialize(df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue_sum"), F.count("revenue").alias("valued"), *quantity, *extra))


def subtotals_by(subtotals: DataFrame, keys: Sequence[str] = (), extra: Sequence[Column] = ()) -> DataFrame:
    """The measures of :func:`revenue_by`, added up from subtotals; without ``keys`` always one row."""
    total = F.sum("revenue_sum")
    return subtotals.groupBy(*keys).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("orders"), F.coalesce(total, F.lit(0.0)).cast("double").alias("revenue_total"),
        F.try_divide(total, F.sum("valued")).alias("revenue_avg"), *extra)


def revenue_overall(df: DataFrame, revenue: str = "revenue") -> DataFrame:
    """Revenue measures over the whole table: exactly one row, even for empty input."""
    return df.agg(*revenue_measures(revenue))


def product_totals(df: DataFrame, keys: Sequence[str] = ("product_id", "product_name"),
                   revenue: str = "revenue", quantity: str = "quantity") -> DataFrame:
    """Lines, revenue and (when present) quantity per product id and name."""
    measures = revenue_measures(revenue)[:2]
    if quantity in df.columns:
        measures.append(F.coalesce(F.sum(quantity), F.lit(0.0)).cast("double")
                        .alias("quantity_total"))
    return df.groupBy(*keys).agg(*measures)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a top-k (each task keeps k rows); the rank is
    numbered over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns)


def top_products(totals: DataFrame, k: int = 50) -> DataFrame:
    """Products with the highest total revenue; ties by id then name, nulls last."""
    order = [F.col("revenue_total").desc(), F.col("product_id").asc_nulls_last(),
             F.col("product_name").asc_nulls_last()]
    return top_k(totals, k, order).withColumn("rank", F.col("rank").cast("int"))
