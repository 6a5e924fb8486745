"""Invalid-date policies and revenue repair.

Date policies: ``none`` keeps rows as they are, ``drop`` removes rows whose date
is null, ``median``/``mean``/``const`` fill null dates. Fill values are
whole-table (or per-group) statistics from one aggregate, joined back as a
single broadcast row (or per group), so no data passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreport.functions.dates import from_micros, to_micros
from tabreport.operators.quantiles import (
    exact_medians,
    join_groups,
    materialize,
    median_of_materialized,
)

POLICIES = ("none", "drop", "median", "mean", "const")
FILL_MODES = ("median", "mean", "const")
SALES_CONST_FILL = dt.datetime(2022, 1, 1, 0, 0, 0)  # a bare date is read as midnight
KPI_CONST_FILL = dt.datetime(2022, 1, 1, 12, 0, 0)  # the KPI job fills at noon


def with_median_date(groups: DataFrame, rows: DataFrame, date_col: str, by: Sequence[str],
                     name: str) -> DataFrame:
    """Add to one row per group the exact median of its rows' dates, midway between the
    middle pair, rounded down.

    Values below 2**53 are exact as doubles, which covers every date to year 2255.
    """
    micros = rows.select(*by, to_micros(F.col(date_col)).alias("__date"))
    joined = join_groups(groups, exact_medians(micros, ["__date"], by), by)
    return joined.withColumn(name, from_micros(F.floor("__date_median"))).drop("__date_median")


def mean_micros(micros: Column) -> Column:
    """Exact mean of epoch microseconds, rounded toward negative infinity.

    The sum is a decimal(38,0), so it cannot overflow; subtracting the
    non-negative remainder makes the division exact.
    """
    total = F.sum(micros.cast("decimal(38,0)"))
    n = F.count(micros).cast("decimal(38,0)")
    return F.when(n > 0, ((total - F.pmod(total, n)) / n).cast("long"))


def lit_ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def date_fill_stats(df: DataFrame, date_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group (or once): ``valid``, ``missing``, ``median_fill`` and ``mean_fill``.

    The whole-table median is selected by rank over bounded histograms
    (:func:`exact_median_micros`), medians per group by :func:`exact_quantiles`.
    """
    m = to_micros(F.col(date_col))
    counts = [
        F.count(F.col(date_col)).alias("valid"),
        F.count_if(F.col(date_col).isNull()).alias("missing"),
    ]
    if by:
        groups = df.groupBy(*by).agg(*counts, from_micros(mean_micros(m)).alias("mean_fill"))
        return with_median_date(groups, df, date_col, by, "median_fill")
    # The input is read twice (counts and median), so its date is materialized once.
    narrow = materialize(df.select(m.alias("__m")))
    m = F.col("__m")
    stats = narrow.agg(F.count(m).alias("valid"), F.count_if(m.isNull()).alias("missing"),
                       from_micros(mean_micros(m)).alias("mean_fill"))
    median = median_of_materialized(narrow, m).select(
        from_micros(F.col("median")).alias("median_fill"))
    return stats.crossJoin(median).select("valid", "missing", "median_fill", "mean_fill")


def fill_value_column(mode: str, const: dt.datetime | None) -> Column:
    """The fill value of ``mode`` as a column of the ``date_fill_stats`` row."""
    if mode == "median":
        return F.col("median_fill")
    if mode == "mean":
        return F.col("mean_fill")
    if mode == "const":
        if const is None:
            raise ValueError("the const policy needs a fill value")
        return lit_ts(const)
    raise ValueError(f"unknown fill mode: {mode!r}")


def apply_date_policy(df: DataFrame, date_col: str, policy: str,
                      const: dt.datetime | None = None, by: Sequence[str] = (),
                      flag_col: str | None = None, stats: DataFrame | None = None) -> DataFrame:
    """Apply a date policy to a typed table.

    ``drop`` filters null dates; fill modes replace null dates by the fill value
    of all valid dates (per ``by`` group when given). ``flag_col`` names an
    optional boolean column that is true where a date was filled. ``stats`` are the table's
    :func:`date_fill_stats`, where they are known already.
    """
    if date_col not in df.columns:
        raise ValueError(f"date column {date_col!r} is not in the table")
    if policy not in POLICIES:
        raise ValueError(f"unknown date policy: {policy!r}")
    d = F.col(date_col)
    if policy == "none":
        return df.withColumn(flag_col, F.lit(False)) if flag_col else df
    if policy == "drop":
        out = df.filter(d.isNotNull())
        return out.withColumn(flag_col, F.lit(False)) if flag_col else out
    if policy == "const":
        fill = fill_value_column("const", const)
        joined = df
    else:
        stats = (date_fill_stats(df, date_col, by) if stats is None else stats).select(
            *by, fill_value_column(policy, const).alias("__fill"))
        joined = (df.join(stats, on=list(by), how="left") if by
                  else df.crossJoin(F.broadcast(stats)))
        fill = F.col("__fill")
    cols = []
    for name in df.columns:
        cols.append(F.coalesce(d, fill).alias(name) if name == date_col else F.col(name))
        if flag_col and name == date_col:
            cols.append((d.isNull() & fill.isNotNull()).alias(flag_col))
    return joined.select(*cols)


def line_revenue(df: DataFrame, price: str = "unit_price", quantity: str = "quantity",
                 discount: str = "discount") -> Column:
    """price * quantity * (1 - discount), unrounded; an absent discount column is 0."""
    disc = F.col(discount) if discount in df.columns else F.lit(0.0)
    return F.col(price) * F.col(quantity) * (F.lit(1.0) - disc)


def backfill_revenue(df: DataFrame, revenue: str = "revenue") -> DataFrame:
    """Replace only null revenue by the line revenue; wrong numbers are kept.

    Adds ``revenue_raw`` (the parsed value) before ``revenue`` and ``backfilled``
    after it; ``backfilled`` is true wherever the parsed revenue was null, even
    when the line revenue is null too.
    """
    calc = line_revenue(df)
    cols = []
    for name in df.columns:
        if name == revenue:
            cols += [
                F.col(revenue).alias("revenue_raw"),
                F.coalesce(F.col(revenue), calc).alias("revenue"),
                F.col(revenue).isNull().alias("backfilled"),
            ]
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def derive_revenue(df: DataFrame) -> DataFrame:
    """Add ``revenue`` from price, quantity and discount, for files without revenue."""
    return df.withColumn("revenue", line_revenue(df))
