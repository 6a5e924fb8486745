"""SQL fragments shared by the DuckDB statements that restate each job's result.

They spell out the parsing rules independently of the Spark code, so a test can
run a job and its statement over the same tables and compare the rows.
"""

from __future__ import annotations

from tabreport.functions.text import NULL_TOKENS

NULL_LIST = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"

_TIME = r"(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?"
# (pattern, order of the captured y/m/d groups) for each accepted form.
_ISO = [r"^(\d{4})-(\d{1,2})-(\d{1,2})" + _TIME + "$", r"^(\d{4})/(\d{1,2})/(\d{1,2})" + _TIME + "$",
        r"^(\d{4})(\d{2})(\d{2})" + _TIME + "$"]
_AMBIGUOUS = [r"^(\d{1,2})/(\d{1,2})/(\d{4})" + _TIME + "$",
              r"^(\d{1,2})-(\d{1,2})-(\d{4})" + _TIME + "$",
              r"^(\d{1,2})\.(\d{1,2})\.(\d{4})" + _TIME + "$"]
NUMBER_RE = r"^[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?$"


def tok(c: str) -> str:
    """The cell, or NULL when it equals a null token."""
    return f"(CASE WHEN {c} IN {NULL_LIST} THEN NULL ELSE {c} END)"


def clean(c: str) -> str:
    return f"regexp_replace({tok(c)}, '^\\s+|\\s+$', '', 'g')"


def _ts(pattern: str, names: list[str], t: str) -> str:
    x = f"regexp_extract({t}, '{pattern}', {names!r})"
    return (f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', "
            f"{x}.y::INT, {x}.m::INT, {x}.d::INT, coalesce(nullif({x}.h, '')::INT, 0), "
            f"coalesce(nullif({x}.mi, '')::INT, 0), coalesce(nullif({x}.s, '')::INT, 0)), "
            f"'%Y-%m-%d %H:%M:%S')")


def parse_date(t: str, day_first: str = "false") -> str:
    """Timestamp of a cleaned text ``t``; ``day_first`` is a SQL boolean expression."""
    whens = []
    for p in _ISO:
        whens.append(f"WHEN regexp_full_match({t}, '{p}') THEN {_ts(p, ['y', 'm', 'd', 'h', 'mi', 's'], t)}")
    for p in _AMBIGUOUS:
        mf = _ts(p, ['m', 'd', 'y', 'h', 'mi', 's'], t)
        df = _ts(p, ['d', 'm', 'y', 'h', 'mi', 's'], t)
        whens.append(f"WHEN regexp_full_match({t}, '{p}') THEN "
                     f"(CASE WHEN {day_first} THEN {df} ELSE {mf} END)")
    return "(CASE " + " ".join(whens) + " ELSE NULL END)"


def amount(c: str, decimal_comma: bool = True) -> str:
    s = clean(c)
    if decimal_comma:
        s = f"replace({s}, ',', '.')"
    return f"(CASE WHEN regexp_matches({s}, '{NUMBER_RE}') THEN CAST({s} AS DOUBLE) END)"


def whole(c: str) -> str:
    d = amount(c, decimal_comma=False)
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def day_first_flag(table: str, col: str, by: str | None = None) -> str:
    """SELECT of the column-wide (or per-``by``) day-first decision over ``table.col``."""
    t = clean(col)
    keys = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    return (f"SELECT {keys}(count(*) > 0 AND count_if({parse_date(t, 'false')} IS NULL)::DOUBLE "
            f"/ count(*) > 0.4 AND count_if({parse_date(t, 'true')} IS NULL) < "
            f"count_if({parse_date(t, 'false')} IS NULL)) AS day_first FROM {table}{group}")
