"""Load-test data and imputation evaluation over the sales lines.

``synthetic_order_lines`` generates any number of raw-shaped sales lines from
``spark.range`` with seeded hashes (value sets taken from the real table);
``mask_order_dates`` blanks an exact share of order dates at random; and
``imputation_error_eval`` measures how far median and mean imputation land from
the true dates of a masked sample.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreport.functions.dates import MICROS_PER_DAY, from_micros, to_micros
from tabreport.operators.quantiles import materialize, median_of_materialized
from tabreport.operators.repair import mean_micros
from tabreport.operators.sampling import flag_k_smallest, seeded_hash
from tabreport.plans.sales import order_lines_typed, raw_lines

DEFAULT_SEED = 42
BLANK_SHARE = 0.05
FIRST_DAY = dt.date(2020, 1, 1)
LAST_DAY = dt.date(2025, 8, 31)
DISCOUNTS = (0.0, 0.05, 0.1, 0.2)  # the discount levels a generated line can carry
RAW_COLUMNS = ("order_id", "order_date", "customer_id", "region", "product_id", "product_name",
               "category", "unit_price", "quantity", "discount", "revenue", "status")


def _draw(i: Column, seed: int, field: str, n: int | Column) -> Column:
    """A seeded draw in 0..n-1 for row ``i`` and a named field."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), i), n if isinstance(n, Column) else F.lit(n))


def _pick(values: Column, i: Column, seed: int, field: str) -> Column:
    return F.element_at(values, (_draw(i, seed, field, F.size(values)) + 1).cast("int"))


def value_sets(lines: DataFrame) -> DataFrame:
    """One row of sorted arrays: the distinct non-null region, category and status
    texts and product pairs. These vocabularies do not grow with the table."""
    return lines.agg(
        F.array_sort(F.collect_set("region")).alias("regions"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.array_sort(F.collect_set(F.when(
            F.col("product_id").isNotNull() & F.col("product_name").isNotNull(),
            F.struct("product_id", "product_name")))).alias("products"),
    )


def synthetic_lines(spark: SparkSession, sets: DataFrame, n: int, seed: int = DEFAULT_SEED,
                    blank_share: float = BLANK_SHARE) -> DataFrame:
    """``n`` seeded sales lines in the raw text shape; exactly round(blank_share * n)
    order dates are null."""
    i = F.col("id")
    days = (LAST_DAY - FIRST_DAY).days + 1
    base = spark.range(n).crossJoin(F.broadcast(sets))
    price_cents = F.lit(10000) + _draw(i, seed, "price", 80001)
    qty = _draw(i, seed, "quantity", 14) + 1
    disc = F.element_at(F.array(*[F.lit(d) for d in DISCOUNTS]),
                        (_draw(i, seed, "discount", len(DISCOUNTS)) + 1).cast("int"))
    price = price_cents / F.lit(100.0)
    revenue = F.round(price * qty * (F.lit(1.0) - disc), 2)
    day = F.date_add(F.lit(FIRST_DAY), _draw(i, seed, "day", days).cast("int"))
    secs = _draw(i, seed, "second", 86400)
    ts = F.timestamp_seconds(F.unix_timestamp(day.cast("timestamp")) + secs)
    with_time = _draw(i, seed, "with_time", 100) < 40
    date_text = F.when(with_time, F.date_format(ts, "yyyy-MM-dd HH:mm:ss")).otherwise(
        F.date_format(day, "yyyy-MM-dd"))
    product = _pick(F.col("products"), i, seed, "product")
    rows = base.select(
        i.alias("__i"),
        F.concat(F.lit("OD"), (F.lit(10000) + i).cast("string")).alias("order_id"),
        date_text.alias("order_date"),
        F.concat(F.lit("C"), (F.lit(1000) + _draw(i, seed, "customer", 200)).cast("string"))
        .alias("customer_id"),
        _pick(F.col("regions"), i, seed, "region").alias("region"),
        product["product_id"].alias("product_id"), product["product_name"].alias("product_name"),
        _pick(F.col("categories"), i, seed, "category").alias("category"),
        F.format_string("%.2f", price).alias("unit_price"), qty.cast("string").alias("quantity"),
        disc.cast("string").alias("discount"), F.format_string("%.2f", revenue).alias("revenue"),
        _pick(F.col("statuses"), i, seed, "status").alias("status"),
    )
    k = F.lit(int(round(blank_share * n)))
    flagged = flag_k_smallest(rows, k, seeded_hash([F.col("__i")], seed), "__blank",
                              tie_break=[F.col("__i")])
    return flagged.select(
        *[F.when(~F.col("__blank"), F.col(c)).alias(c) if c == "order_date" else F.col(c)
          for c in RAW_COLUMNS])


def synthetic_order_lines(spark: SparkSession, tables_dir: str, n: int | None = None,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic lines shaped like ``order_lines``; by default as many as it has."""
    lines = raw_lines(spark, tables_dir)
    if n is None:
        n = lines.count()
    return synthetic_lines(spark, value_sets(lines), n, seed)


def mask_dates(lines: DataFrame, p: float = BLANK_SHARE, seed: int = DEFAULT_SEED,
               date_col: str = "order_date") -> DataFrame:
    """Blank ``date_col`` on exactly round(n * p) rows chosen by a seeded hash.

    Copies of a row are numbered, and their numbers hashed too, so they are chosen apart.
    """
    k = F.round(lines.agg(F.count(F.lit(1)) * F.lit(p)).scalar()).cast("long")
    copy = F.row_number().over(Window.partitionBy(*lines.columns).orderBy(F.lit(0)))
    numbered = lines.withColumn("__copy", copy)
    key = seeded_hash([F.col(c) for c in numbered.columns], seed)
    flagged = flag_k_smallest(numbered, k, key, "masked",
                              tie_break=[F.col(c).asc_nulls_first() for c in lines.columns])
    return flagged.select(*[F.when(~F.col("masked"), F.col(c)).alias(c) if c == date_col
                            else F.col(c) for c in lines.columns], "masked")


def mask_order_dates(spark: SparkSession, tables_dir: str, p: float = BLANK_SHARE,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    return mask_dates(raw_lines(spark, tables_dir), p, seed)


def imputation_error(typed: DataFrame, p: float = BLANK_SHARE, seed: int = DEFAULT_SEED,
                     date_col: str = "order_date") -> DataFrame:
    """Mask exactly round(p * v) valid dates, fill them by median and mean of the
    unmasked valid dates, and report the mean absolute error in days."""
    valid = typed.filter(F.col(date_col).isNotNull())
    # The choice of rows is costly, so the dates are masked once and then read back.
    masked = materialize(mask_dates(valid, p, seed, date_col="__none").select(
        to_micros(F.col(date_col)).alias("__true"), "masked"))
    known = masked.filter(~F.col("masked"))
    median = median_of_materialized(known, F.col("__true")).select(from_micros(F.col("median")).alias("median"))
    fills = median.crossJoin(known.agg(from_micros(mean_micros(F.col("__true"))).alias("mean")))
    sample = masked.filter(F.col("masked")).crossJoin(F.broadcast(fills))

    def err(mode: str) -> Column:
        gap = F.abs(F.col("__true") - to_micros(F.col(mode)))
        return F.avg(gap / F.lit(float(MICROS_PER_DAY)))

    stats = sample.agg(F.count(F.lit(1)).alias("masked"), err("median").alias("median_mae"),
                       err("mean").alias("mean_mae"))
    out = stats.crossJoin(fills)
    return out.select(F.stack(
        F.lit(2),
        F.lit("median"), F.col("masked"), F.col("median"), F.col("median_mae"),
        F.lit("mean"), F.col("masked"), F.col("mean"), F.col("mean_mae"),
    ).alias("mode", "masked", "fill_value", "mae_days")).select(
        "mode", F.col("masked").cast("long"), "fill_value", F.col("mae_days").cast("double"))


def imputation_error_eval(spark: SparkSession, tables_dir: str, p: float = BLANK_SHARE,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    return imputation_error(order_lines_typed(spark, tables_dir), p, seed)
