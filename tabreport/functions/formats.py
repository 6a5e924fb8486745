"""Text rendering of typed columns for export, chosen by column name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType, TimestampType

# Name fragments (lower-cased) that select a format; the first match wins.
CURRENCY_NAMES = ("ingreso", "monto", "importe")
PERCENT_NAMES = ("porcentaje",)
SCORE_NAMES = ("puntaje",)
INTEGER_NAMES = ("edad",)
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def currency(c: Column, symbol: str = "$") -> Column:
    """``$1,234.50``; negatives ``-$350.00``; rounded half away from zero."""
    r = F.round(c.cast("double"), 2)
    body = F.format_number(F.abs(r), 2)
    return F.when(r < 0, F.concat(F.lit("-" + symbol), body)).otherwise(
        F.concat(F.lit(symbol), body))


def percent(c: Column) -> Column:
    """A fraction shown as a percentage with two decimals: 0.125 is ``12.50%``."""
    return F.concat(F.format_string("%.2f", F.round(c.cast("double") * 100, 2)), F.lit("%"))


def two_decimals(c: Column) -> Column:
    return F.format_string("%.2f", F.round(c.cast("double"), 2))


def whole_number(c: Column) -> Column:
    return F.format_string("%d", F.round(c.cast("double"), 0).cast("long"))


def format_for(name: str, dtype) -> str:
    lower = name.lower()
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return "timestamp"
    if isinstance(dtype, BooleanType):
        return "boolean"
    if isinstance(dtype, NumericType):
        if any(k in lower for k in CURRENCY_NAMES):
            return "currency"
        if any(k in lower for k in PERCENT_NAMES):
            return "percent"
        if any(k in lower for k in SCORE_NAMES):
            return "score"
        if any(k in lower for k in INTEGER_NAMES) or lower == "id":
            return "integer"
        return "plain"
    return "text"


def format_columns(df: DataFrame, symbol: str = "$") -> DataFrame:
    """Every column rendered as text by the format its name selects; nulls stay null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        kind = format_for(f.name, f.dataType)
        if kind == "currency":
            out = currency(c, symbol)
        elif kind == "percent":
            out = percent(c)
        elif kind == "score":
            out = two_decimals(c)
        elif kind == "integer":
            out = whole_number(c)
        elif kind == "timestamp":
            out = F.date_format(c, TIMESTAMP_FORMAT)
        elif kind == "boolean":
            out = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
        else:
            out = c.cast("string")
        cols.append(F.when(c.isNotNull(), out).alias(f.name))
    return df.select(*cols)
