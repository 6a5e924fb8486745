"""Boolean parsing for yes/no cells written in English or Spanish."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabreport.functions.text import strip_ws

# Words read as true and as false once trimmed and lower-cased; anything else is unknown.
TRUE_WORDS = ("true", "1", "t", "yes", "y", "si", "sí")
FALSE_WORDS = ("false", "0", "f", "no")


def parse_flag(c: Column) -> Column:
    """Three-valued boolean: true/false words, otherwise null (``n`` is null)."""
    w = F.lower(strip_ws(c))
    return F.when(w.isin(*TRUE_WORDS), F.lit(True)).when(w.isin(*FALSE_WORDS), F.lit(False))
