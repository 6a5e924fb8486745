"""Exact medians and quantiles with bounded memory per task.

``percentile`` keeps every distinct value of a group in one task at its final
merge. :func:`exact_quantiles` ranks only the values near each quantile. For a
whole-table median of timestamps :func:`exact_median_micros` selects by day:

1. count rows per day (one row per calendar day, bounded by the date range);
2. a running count over those days finds the day(s) holding the two middle ranks;
3. only the rows of those days are counted per distinct value, and a running
   count over them gives the values at the middle ranks.

Every window runs over a bounded histogram (days, or the distinct instants of
at most two days), never over the input rows. The values and the day histogram
are stored in the shared folder, so the several rank lookups read them
instead of recomputing the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreport.functions.dates import MICROS_PER_DAY


def _running(df: DataFrame, order: str) -> DataFrame:
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("__upto", F.sum("__n").over(w)).withColumn(
        "__before", F.col("__upto") - F.col("__n"))


def _at_rank(cum: DataFrame, rank: Column, value: str) -> Column:
    hit = cum.filter((F.col("__before") <= rank) & (rank < F.col("__upto")))
    return hit.select(F.col(value)).scalar()


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The size of the files is known to later joins, so a small result is broadcast however large
    the table it comes from.
    """
    from tabreport.session import work_dir

    path = work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exact_median_micros(df: DataFrame, micros: Column, bucket: int = MICROS_PER_DAY,
                        materialized: bool = False) -> DataFrame:
    """One row, ``median``: the exact median of the non-null values of ``micros``,
    midway between the two middle values for an even count, rounded down; null
    when there is no value.

    The selection reads the values several times, so unless ``df`` is already
    materialized the values are stored once as a single long column.
    """
    x = df.select(micros.alias("__x")).filter(F.col("__x").isNotNull())
    if not materialized:
        x = materialize(x)
    b = F.floor(F.col("__x") / F.lit(bucket))
    days = _running(x.groupBy(b.alias("__b")).agg(F.count(F.lit(1)).alias("__n")), "__b")
    days = materialize(days)
    total = days.agg(F.sum("__n")).scalar()
    lo_rank = F.floor((total - 1) / 2)
    hi_rank = F.floor(total / 2)
    lo_day, hi_day = _at_rank(days, lo_rank, "__b"), _at_rank(days, hi_rank, "__b")
    offset = _at_rank(days, lo_rank, "__before")
    near = x.filter(b.between(lo_day, hi_day)).groupBy("__x").agg(
        F.count(F.lit(1)).alias("__n"))
    values = _running(near, "__x").withColumns({
        "__upto": F.col("__upto") + offset, "__before": F.col("__before") + offset})
    lo, hi = _at_rank(values, lo_rank, "__x"), _at_rank(values, hi_rank, "__x")
    one = df.sparkSession.range(1)
    return one.select((lo + F.floor((hi - lo) / 2)).cast("long").alias("median"))


def median_of_materialized(narrow: DataFrame, micros: Column) -> DataFrame:
    """Exact median (one row, ``median``) of a materialized column, by rank selection."""
    return exact_median_micros(narrow, micros, materialized=True)


# Cut points that split the distinct values of a group into buckets of similar size.
CUTS = tuple(i / 64 for i in range(1, 64))
# Distinct values of a bucket that one task may sort; larger buckets are cut again.
SORTED_VALUES = 100_000


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation, per group and column.

    One row per group of ``by`` and column with a non-null value: the group keys (null is a
    group), ``column_name`` and ``quantiles`` (one double per probability).

    Equal values are counted first. A sketch then cuts each group's distinct values into
    buckets, and exact bucket counts tell which buckets hold the wanted ranks. Those are cut
    again until none has more than ``SORTED_VALUES`` distinct values, and only then sorted. The
    cuts decide how even the buckets are, not the result.
    """
    keys = F.struct(*[F.col(b) for b in by], F.col("__column"))
    cells = df.select(*by, *[F.col(c).cast("double").alias(f"__v{i}") for i, c in enumerate(columns)])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(f"__v{i}").alias("x")) for i, c in enumerate(columns)]))
    cells = cells.select(*by, pairs.alias("__pair")).where("__pair.x is not null").withColumn(
        "__column", F.col("__pair.name"))
    # ``part`` tells a group's buckets apart, and ``start`` is how many values come before them.
    values = materialize(cells.groupBy(keys.alias("g"), F.col("__pair.x").alias("x")).agg(F.count(F.lit(1)).alias("n")).withColumns(
        {"part": F.lit(0).cast("long"), "start": F.lit(0).cast("long")}))
    totals = values.groupBy("g").agg(F.sum("n").alias("total"))

    places = [(F.col("total") - 1) * F.lit(float(p)) for p in probabilities]
    ranks = [r for place in places for r in (F.floor(place), F.ceil(place))]

    def holds(rank: Column) -> Column:
        return (F.col("before") <= rank) & (rank < F.col("before") + F.col("n"))

    def holds_any() -> Column:
        return F.exists(F.array(*ranks), holds)

    while True:
        # The sketch may differ when it is computed again, so its cuts are kept.
        cuts = values.groupBy("g", "part").agg(F.percentile_approx("x", list(CUTS), 1000).alias("cuts"))
        cuts = materialize(cuts.join(totals.withColumnRenamed("g", "of"), F.col("g") == F.col("of")).select(
            F.col("g").alias("of"), F.col("part").alias("of_part"), "cuts", "total"))
        dealt = values.join(cuts, (F.col("g") == F.col("of")) & (F.col("part") == F.col("of_part"))).select(
            "g", "x", "n", "start", "total", "part", F.size(F.filter("cuts", lambda c: c < F.col("x"))).alias("bucket"))
        earlier = Window.partitionBy("g", "part").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        buckets = dealt.groupBy("g", "part", "bucket", "total", "start").agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("size")).withColumn(
            "before", F.col("start") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        wanted = materialize(buckets.where(holds_any()).select(
            F.col("g").alias("of"), F.col("part").alias("p"), F.col("bucket").alias("b"), F.col("before").alias("first"), "size"))
        same = (F.col("g") == F.col("of")) & (F.col("part") == F.col("p")) & (F.col("bucket") == F.col("b"))
        near = dealt.join(wanted, same).select(
            "g", "x", "n", "total", (F.col("part") * (len(CUTS) + 1) + F.col("bucket")).alias("part"), F.col("first").alias("start"))
        if (wanted.agg(F.max("size")).first()[0] or 0) <= SORTED_VALUES:
            break
        values = materialize(near.drop("total"))
    below = Window.partitionBy("g", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    near = near.withColumn("before", F.col("start") + F.coalesce(F.sum("n").over(below), F.lit(0)))
    found = near.where(holds_any()).groupBy("g", "total").agg(
        *[F.max(F.when(holds(r), F.col("x"))).alias(f"r{i}") for i, r in enumerate(ranks)])
    results = []
    for i, place in enumerate(places):
        low, high = F.col(f"r{2 * i}"), F.col(f"r{2 * i + 1}")
        part = place - F.floor(place)
        results.append(F.when(low == high, low).otherwise(low * (1 - part) + high * part))
    return found.select(*[F.col("g")[b].alias(b) for b in by], F.col("g")["__column"].alias("column_name"),
                        F.array(*results).alias("quantiles"))


def exact_medians(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per group with a value in some column (without ``by`` always one row): the keys
    and ``X_median`` of each column."""
    long = exact_quantiles(df, columns, [0.5], by)
    return long.groupBy(*by).agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("quantiles")[0])).alias(f"{c}_median") for c in columns])


def join_groups(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join of two tables with one row per group, where null keys are equal; without
    ``by`` both have one row."""
    if not by:
        return left.join(right, how="left")
    names = {b: f"__{b}" for b in by}
    right = right.withColumnsRenamed(names)
    same = [left[b].eqNullSafe(right[n]) for b, n in names.items()]
    return left.join(right, same, "left").drop(*names.values())
