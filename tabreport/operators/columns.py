"""Binding column roles and normalizing header names of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names tried for each role after an explicit name, in order; case-sensitive.
ROLE_DEFAULTS = {
    "date": ("order_date", "Fecha_Registro", "Registration_Date"),
    "category": ("category", "Categoria", "Category"),
    "region": ("region", "Region"),
    "revenue": ("revenue", "Ingreso_Mensual", "Monthly_Income"),
}


def resolve_column(df: DataFrame, role: str, explicit: str | None = None) -> str | None:
    """The first name present among the explicit one and the role's defaults.

    A wrong explicit name falls through to the defaults; None when nothing matches.
    """
    for name in ((explicit,) if explicit else ()) + ROLE_DEFAULTS[role]:
        if name in df.columns:
            return name
    return None


def normalize_name(name: str) -> str:
    """Trim, spaces to underscores, then tabs and line breaks to spaces."""
    out = name.strip().replace(" ", "_")
    for ch in "\t\r\n":
        out = out.replace(ch, " ")
    return out


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_name`; names equal ignoring case raise."""
    names = [normalize_name(c) for c in df.columns]
    folded = [n.lower() for n in names]
    clashes = sorted({n for n in names if folded.count(n.lower()) > 1})
    if clashes:
        raise ValueError(f"header names collide after normalizing: {clashes}")
    return df.toDF(*names)


def select_canonical(df: DataFrame, date: str | int = 0, category: str | int = 1,
                     revenue: str | int = 2) -> DataFrame:
    """The three KPI roles as ``Date``, ``Category``, ``Revenue``; positions are clamped
    to the last column."""
    if not df.columns:
        raise ValueError("the input has no columns")

    def pick(x: str | int) -> str:
        return x if isinstance(x, str) else df.columns[min(x, len(df.columns) - 1)]

    return df.select(F.col(f"`{pick(date)}`").alias("Date"),
                     F.col(f"`{pick(category)}`").alias("Category"),
                     F.col(f"`{pick(revenue)}`").alias("Revenue"))
