"""Column profiles: numeric, categorical, temporal and dispersion statistics.

Numeric and temporal statistics of all columns come from a single global
aggregate (one pass, partial aggregation on every task), then ``stack``
turns that one row into one row per column. Quartiles are joined to these rows. Categorical statistics unpivot
the text columns and count ``(column, value)`` pairs, so the work spreads
over the distinct values instead of one task per column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tabreport.functions.dates import MICROS_PER_DAY, from_micros, to_micros
from tabreport.operators import quantiles
from tabreport.operators.quantiles import exact_quantiles, join_groups
from tabreport.operators.repair import mean_micros

QUARTILES = (0.25, 0.5, 0.75)

NUMERIC_FIELDS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")
TEMPORAL_FIELDS = ("count", "ts_mean", "ts_min", "ts_p25", "ts_p50", "ts_p75", "ts_max",
                   "mean_age_days")
PROFILE_COLUMNS = ("column_name", "pos", "kind", "count", "unique", "top", "freq", "mean", "std",
                   "min", "p25", "p50", "p75", "max", "iqr", "cv", "ts_mean", "ts_min", "ts_p25",
                   "ts_p50", "ts_p75", "ts_max", "mean_age_days")


def column_kind(dtype) -> str:
    if isinstance(dtype, BooleanType):
        return "boolean"
    if isinstance(dtype, NumericType):
        return "numeric"
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return "timestamp"
    return "text"


def kinds(df: DataFrame) -> dict[str, str]:
    return {f.name: column_kind(f.dataType) for f in df.schema.fields}


def _quartiles(df: DataFrame, columns: Sequence[str], accuracy: int | None, by: Sequence[str] = ()) -> DataFrame:
    """``column_name`` and ``quantiles`` (p25, p50, p75) of each column that has a value, per group."""
    if not accuracy:
        return exact_quantiles(df, columns, QUARTILES, by)
    one = df.groupBy(*by).agg(*[F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(f"q{i}")
                   for i, c in enumerate(columns)])
    args = [x for i, c in enumerate(columns) for x in (F.lit(c), F.col(f"q{i}"))]
    return one.select(*by, F.stack(F.lit(len(columns)), *args).alias("column_name", "quantiles"))


def profile_numeric(df: DataFrame, columns: Sequence[str] | None = None,
                    accuracy: int | None = None, quartiles: DataFrame | None = None,
                    by: Sequence[str] = ()) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75, max per numeric column (and group of ``by``).

    Quartiles interpolate linearly between order statistics; ``accuracy``
    switches them to ``percentile_approx``. ``quartiles`` are those already known.
    """
    if columns is None:
        columns = [c for c, k in kinds(df).items() if k == "numeric"]
    aggs, args = [], [F.lit(len(columns))]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        args += [F.lit(c), *[F.col(f"{name}{i}") for name in ("c", "m", "s", "lo", "hi")]]
    rows = df.groupBy(*by).agg(*aggs).select(*by, F.stack(*args).alias("column_name", "count", "mean", "std", "min", "max"))
    q = F.col("quantiles")
    quartiles = quartiles or _quartiles(df, columns, accuracy, by)
    return join_groups(rows, quartiles, [*by, "column_name"]).withColumns(
        {"p25": q[0], "p50": q[1], "p75": q[2]}).select(*by, "column_name", *NUMERIC_FIELDS)


def _dispersion() -> dict[str, Column]:
    mean, std = F.col("mean"), F.col("std")
    cv = F.when((mean != 0) & std.isNotNull(), std / mean)
    return {"iqr": F.col("p75") - F.col("p25"), "cv": cv}


def profile_dispersion(numeric: DataFrame) -> DataFrame:
    """iqr (p75 - p25) and signed cv (std / mean, null when mean is 0 or null)."""
    return numeric.select("column_name", *[c.alias(name) for name, c in _dispersion().items()])


def profile_categorical(df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """count, unique, top (most frequent; ties to the smallest text) and freq per column (and group of ``by``)."""
    if columns is None:
        columns = [c for c, k in kinds(df).items() if k in ("text", "boolean")]
    cells = df.select(*by, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        list(by), list(columns), "column_name", "value").filter(F.col("value").isNotNull())
    pairs = cells.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = pairs.groupBy(*by, "column_name").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("unique"),
        F.min_by(F.col("value"), F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").cast("long").alias("freq"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    # Columns without any value still get a row (count 0, top and freq null).
    names = df.select(*by).distinct().crossJoin(F.broadcast(names)) if by else names
    out = join_groups(names, stats, [*by, "column_name"])
    return out.select(
        *by, "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"), "top", "freq")


def profile_temporal(df: DataFrame, as_of: dt.datetime, columns: Sequence[str] | None = None,
                     accuracy: int | None = None, quartiles: DataFrame | None = None,
                    by: Sequence[str] = ()) -> DataFrame:
    """count, mean, min, quartiles, max and mean age in whole days per timestamp column.

    Instants are computed on epoch microseconds and rounded down; the age of a
    value is the whole days to ``as_of``, rounded toward negative infinity.
    """
    if columns is None:
        columns = [c for c, k in kinds(df).items() if k == "timestamp"]
    as_of_us = to_micros(F.lit(as_of).cast("timestamp"))
    micros = df.select(*by, *[to_micros(F.col(c)).alias(c) for c in columns])
    aggs, args = [], [F.lit(len(columns))]
    for i, c in enumerate(columns):
        m = F.col(c)
        aggs += [F.count(m).alias(f"c{i}"), mean_micros(m).alias(f"mean{i}"),
                 F.min(m).alias(f"lo{i}"), F.max(m).alias(f"hi{i}"),
                 F.avg(F.floor((as_of_us - m) / F.lit(MICROS_PER_DAY))).cast("double").alias(f"age{i}")]
        args += [F.lit(c), F.col(f"c{i}"), *[from_micros(F.col(f"{name}{i}")) for name in ("mean", "lo", "hi")],
                 F.col(f"age{i}")]
    rows = micros.groupBy(*by).agg(*aggs).select(*by, F.stack(*args).alias(
        "column_name", "count", "ts_mean", "ts_min", "ts_max", "mean_age_days"))
    quartiles = quartiles or _quartiles(micros, columns, accuracy, by)
    return join_groups(rows, quartiles, [*by, "column_name"]).withColumns({
        name: from_micros(F.floor(F.col("quantiles")[i])) for i, name in enumerate(("ts_p25", "ts_p50", "ts_p75"))
    }).select(*by, "column_name", *TEMPORAL_FIELDS)


def profile_table(df: DataFrame, as_of: dt.datetime, accuracy: int | None = None,
                  materialize: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """One row per column in table order: kind and every statistic that applies.

    With ``by`` every group has its own profile of the other columns, as if it were a table.
    The statistics take several passes over the input; with ``materialize`` it is written to
    the shared folder first, so an expensive input (parsed text) is computed once.
    """
    if materialize:
        df = quantiles.materialize(df)
    kind = {c: k for c, k in kinds(df).items() if c not in by}
    numeric = [c for c, k in kind.items() if k == "numeric"]
    categorical = [c for c, k in kind.items() if k in ("text", "boolean")]
    temporal = [c for c, k in kind.items() if k == "timestamp"]
    parts = []
    measured = df.select(*by, *numeric, *[to_micros(F.col(c)).alias(c) for c in temporal])
    quartiles = _quartiles(measured, [*numeric, *temporal], accuracy, by) if numeric or temporal else None
    if numeric:
        parts.append(profile_numeric(df, numeric, accuracy, quartiles, by).withColumns(_dispersion()))
    if categorical:
        parts.append(profile_categorical(df, categorical, by))
    if temporal:
        parts.append(profile_temporal(df, as_of, temporal, accuracy, quartiles, by))
    meta = df.sparkSession.createDataFrame([(c, i + 1, k) for i, (c, k) in enumerate(kind.items())],
                                           "column_name string, pos int, kind string")
    meta = df.select(*by).distinct().crossJoin(F.broadcast(meta)) if by else meta
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p, allowMissingColumns=True)
    out = join_groups(meta, combined, [*by, "column_name"])
    typed = {
        "count": "long", "unique": "long", "top": "string", "freq": "long", "mean": "double",
        "std": "double", "min": "double", "p25": "double", "p50": "double", "p75": "double",
        "max": "double", "iqr": "double", "cv": "double", "ts_mean": "timestamp",
        "ts_min": "timestamp", "ts_p25": "timestamp", "ts_p50": "timestamp",
        "ts_p75": "timestamp", "ts_max": "timestamp", "mean_age_days": "double",
    }
    return out.select(*by, "column_name", "pos", "kind", *[
        (F.col(name) if name in out.columns else F.lit(None)).cast(t).alias(name) for name, t in typed.items()])
