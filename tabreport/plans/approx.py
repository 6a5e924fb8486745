"""Approximate statistics for tables too large for exact quantiles or distinct counts.

Counts, sums, means, minima and maxima stay exact; quantiles use
``percentile_approx`` (a mergeable sketch, bounded memory per group) and
distinct counts use ``approx_count_distinct`` (HyperLogLog++).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabreport.functions.dates import from_micros, to_micros
from tabreport.operators import groups
from tabreport.operators.coerce import AMOUNT_COLUMNS
from tabreport.plans.sales import order_lines_typed, raw_lines
from tabreport.plans.subscribers import subscribers_clean

# Sketch accuracy: the rank error of percentile_approx is at most 1/ACCURACY of the count.
ACCURACY = 1000
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_profile_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = order_lines_typed(spark, tables_dir)
    aggs = []
    for i, c in enumerate(AMOUNT_COLUMNS):
        x = F.col(c)
        aggs += [F.count(x).alias(f"c{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], ACCURACY).alias(f"q{i}")]
    one = typed.agg(*aggs)
    args = [F.lit(len(AMOUNT_COLUMNS))]
    for i, c in enumerate(AMOUNT_COLUMNS):
        q = F.col(f"q{i}")
        args += [F.lit(c), F.col(f"c{i}"), F.col(f"lo{i}"), q[0], q[1], q[2], F.col(f"hi{i}")]
    return one.select(F.stack(*args).alias("column_name", "count", "min", "p25", "p50", "p75",
                                          "max"))


def approx_profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null count (exact) and distinct count (sketch) of every text column.

    The text columns are unpivoted and grouped by column name, so each task
    keeps one HyperLogLog++ sketch per column and partial aggregation sends
    only those sketches through the shuffle.
    """
    raw = raw_lines(spark, tables_dir)
    cols = [f.name for f in raw.schema.fields if isinstance(f.dataType, StringType)]
    cells = raw.select(*cols).unpivot([], cols, "column_name", "value")
    stats = cells.groupBy("column_name").agg(
        F.count("value").cast("long").alias("count"),
        F.approx_count_distinct("value", DISTINCT_RSD).cast("long").alias("unique"))
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"))


def approx_median_date_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = order_lines_typed(spark, tables_dir)
    d = F.col("order_date")
    return typed.agg(
        from_micros(F.percentile_approx(to_micros(d), 0.5, ACCURACY)).alias("fill_value"),
        F.count(d).cast("long").alias("valid"),
        F.count_if(d.isNull()).cast("long").alias("filled"))


def approx_category_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.category_stats(subscribers_clean(spark, tables_dir), accuracy=ACCURACY)
