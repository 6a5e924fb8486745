"""Column-level functions: null tokens, numbers, booleans, dates and text formats."""

from tabreport.functions.booleans import FALSE_WORDS, TRUE_WORDS, parse_flag
from tabreport.functions.dates import (
    DATE_FORMS_NOTE,
    age_days,
    from_micros,
    parse_date,
    to_micros,
)
from tabreport.functions.numbers import NUMBER_PATTERN, parse_amount, parse_whole
from tabreport.functions.text import NULL_TOKENS, latin1_safe, non_latin1_count, null_if_token, strip_ws

__all__ = [
    "DATE_FORMS_NOTE", "FALSE_WORDS", "NULL_TOKENS", "NUMBER_PATTERN", "TRUE_WORDS",
    "age_days", "from_micros", "latin1_safe", "non_latin1_count",
    "null_if_token", "parse_amount", "parse_date", "parse_flag", "parse_whole",
    "strip_ws", "to_micros",
]
