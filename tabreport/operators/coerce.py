"""Typed views of the raw text tables.

Every cell equal to a null token becomes null. Amounts, whole numbers, flags and
dates are parsed by the rules in ``tabreport.functions``. Dates written in the
ambiguous numeric forms are read month-first unless more than ``threshold`` of
the column fails month-first and day-first fails on fewer cells; that decision
is taken over the whole column, or within each group of ``by`` (for example per
delivered file), by one aggregate joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabreport.functions.booleans import parse_flag
from tabreport.functions.dates import parse_date
from tabreport.functions.numbers import parse_amount, parse_whole
from tabreport.functions.text import null_if_token
from tabreport.operators.quantiles import materialize

DAY_FIRST_THRESHOLD = 0.4
AMBIGUOUS_START = r"(?U)^\s*[0-9]{1,2}[-/.]"

ORDER_LINE_COLUMNS = (
    "order_id", "order_date", "customer_id", "region", "product_id", "product_name",
    "category", "unit_price", "quantity", "discount", "revenue", "status", "source_file",
    "loaded_at",
)
AMOUNT_COLUMNS = ("unit_price", "quantity", "discount", "revenue")
SUBSCRIBER_COLUMNS = (
    "ID", "Nombre", "Edad", "Ingreso_Mensual", "Fecha_Registro", "Suscripcion_Activa",
    "Categoria", "Puntaje",
)
REGISTRATION_COLUMNS = (
    "ID", "Registration_Date", "Category", "Monthly_Income", "Status", "source_file",
    "uploaded_at",
)

_DAY_FIRST = "__day_first"


def date_order_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                     threshold: float = DAY_FIRST_THRESHOLD,
                     weight: str | None = None) -> DataFrame:
    """Failure counts of both readings, pooled over ``columns``, and the decision.

    Columns: ``by`` keys, ``cells``, ``month_first_failed``, ``day_first_failed``,
    ``month_first_ratio`` and ``day_first``. ``weight`` names a row-count column
    when ``df`` is already a dictionary of distinct texts with their counts.
    """
    w = F.col(weight) if weight else F.lit(1)
    texts = {f"__datetext{i}": F.col(c) for i, c in enumerate(columns)}
    month = df.select(*by, *([weight] if weight else []), *[c.alias(t) for t, c in texts.items()],
                      *[parse_date(c, False).isNull().alias(f"{t}_m") for t, c in texts.items()])
    # ISO and compact forms read the same either way; only texts that start
    # with a one- or two-digit number need the second reading.
    both = month.withColumns({f"{t}_d": F.when(
        F.col(t).rlike(AMBIGUOUS_START), parse_date(F.col(t), True).isNull()).otherwise(F.col(f"{t}_m")) for t in texts})

    def count(reading: str) -> Column:
        return sum((F.coalesce(F.sum(F.when(F.col(f"{t}_{reading}"), w).otherwise(F.lit(0))), F.lit(0)) for t in texts), F.lit(0))

    cells = F.coalesce(F.sum(w), F.lit(0)) * F.lit(len(texts))
    stats = both.groupBy(*by).agg(
        cells.cast("long").alias("cells"),
        count("m").cast("long").alias("month_first_failed"),
        count("d").cast("long").alias("day_first_failed"),
    )
    ratio = F.coalesce(F.try_divide(F.col("month_first_failed"), F.col("cells")).cast("double"),
                       F.lit(0.0))
    return stats.withColumn("month_first_ratio", ratio).withColumn(
        "day_first",
        (F.col("month_first_ratio") > F.lit(threshold))
        & (F.col("day_first_failed") < F.col("month_first_failed")),
    )


def add_parsed_dates(df: DataFrame, columns: dict[str, str], by: Sequence[str] = (),
                     day_first: bool | None = None,
                     threshold: float = DAY_FIRST_THRESHOLD,
                     weight: str | None = None) -> DataFrame:
    """Add a parsed timestamp column for each ``{text column: output column}``.

    ``day_first`` fixes the reading; ``None`` decides it from the data, over the
    whole table (a scalar subquery, computed once) or within each ``by`` group
    (an aggregate joined on the group keys). The raw text columns are kept.
    """
    if not columns:
        return df
    flag: Column | bool
    if day_first is not None:
        flag = day_first
    elif by:
        # One row per group, stored so that the join knows its size and need not move the rows.
        decision = materialize(date_order_stats(df, list(columns), by, threshold, weight))
        df = df.join(decision.select(*by, F.col("day_first").alias(_DAY_FIRST)), on=list(by), how="left")
        flag = F.coalesce(F.col(_DAY_FIRST), F.lit(False))
    else:
        decision = date_order_stats(df, list(columns), (), threshold, weight)
        flag = F.coalesce(decision.select("day_first").scalar(), F.lit(False))
    return df.withColumns({dst: parse_date(F.col(src), flag) for src, dst in columns.items()}).drop(_DAY_FIRST)


def null_tokens_all(df: DataFrame) -> DataFrame:
    """Null every string cell that equals a null token."""
    return df.withColumns({
        f.name: null_if_token(F.col(f.name))
        for f in df.schema.fields if isinstance(f.dataType, StringType)
    })


def _string_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}


def _text(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return null_if_token(c) if name in _string_columns(df) else c


def type_order_lines(raw: DataFrame, by: Sequence[str] = (), day_first: bool | None = None,
                     keep_raw_date: str | None = None) -> DataFrame:
    """Typed sales lines: amounts as doubles (decimal commas read), dates parsed.

    ``keep_raw_date`` names an extra column holding the original date text.
    """
    parsed = add_parsed_dates(raw, {"order_date": "__order_date_ts"}, by, day_first)
    cols: list[Column] = []
    for name in raw.columns:
        if name == "order_date":
            cols.append(F.col("__order_date_ts").alias(name))
        elif name in AMOUNT_COLUMNS:
            cols.append(parse_amount(F.col(name), decimal_comma=True).alias(name))
        else:
            cols.append(_text(raw, name).alias(name))
    if keep_raw_date:
        cols.append(F.col("order_date").alias(keep_raw_date))
    return parsed.select(*cols)


def type_subscribers(raw: DataFrame, day_first: bool | None = None,
                     by: Sequence[str] = ()) -> DataFrame:
    """Typed subscriber export: whole numbers, strict amounts, flags and dates."""
    present = set(raw.columns)
    dates = {"Fecha_Registro": "__fecha_ts"} if "Fecha_Registro" in present else {}
    parsed = add_parsed_dates(raw, dates, by, day_first)
    cols: list[Column] = []
    for name in raw.columns:
        c = F.col(name)
        if name in ("ID", "Edad"):
            cols.append(parse_whole(c).alias(name))
        elif name in ("Ingreso_Mensual", "Puntaje"):
            cols.append(parse_amount(c, decimal_comma=False).alias(name))
        elif name == "Suscripcion_Activa":
            cols.append(parse_flag(c).alias(name))
        elif name == "Fecha_Registro":
            cols.append(F.col("__fecha_ts").alias(name))
        else:
            cols.append(_text(raw, name).alias(name))
    return parsed.select(*cols)


def type_registrations(raw: DataFrame, by: Sequence[str] = (), day_first: bool | None = None,
                       keep_raw_date: str | None = None) -> DataFrame:
    """Typed registrations: parsed date, strict amount (decimal commas are null)."""
    parsed = add_parsed_dates(raw, {"Registration_Date": "__reg_ts"}, by, day_first)
    cols: list[Column] = []
    for name in raw.columns:
        c = F.col(name)
        if name == "Registration_Date":
            cols.append(F.col("__reg_ts").alias(name))
        elif name == "Monthly_Income":
            cols.append(parse_amount(c, decimal_comma=False).alias(name))
        else:
            cols.append(_text(raw, name).alias(name))
    if keep_raw_date:
        cols.append(F.col("Registration_Date").alias(keep_raw_date))
    return parsed.select(*cols)
