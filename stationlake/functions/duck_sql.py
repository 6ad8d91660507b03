"""DuckDB expressions for the DuckDB check SQL that checks the Spark jobs.

Each job that has an exact answer carries a DuckDB statement that
computes the same result over the raw tables registered as views under
their own names.  These helpers keep the statements short and state the
conventions once: integer text as Spark reads it, little-endian doubles
out of WKB bytes, 32-bit narrowing and exact half-up rounding.
"""

from __future__ import annotations

# Characters Spark strips around integer text before reading it.
_WS = r"[\x00-\x20]"


def int_text(col: str) -> str:
    """Integer text (optional sign, ASCII digits, surrounding blanks) as BIGINT, else NULL."""
    return (f"(CASE WHEN regexp_matches(CAST({col} AS VARCHAR), '^{_WS}*[+-]?[0-9]+{_WS}*$') "
            f"THEN TRY_CAST(regexp_replace(CAST({col} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g') AS BIGINT) END)")


def narrow_int(expr: str) -> str:
    """A BIGINT expression as INTEGER, NULL outside the 32-bit range."""
    return f"(CASE WHEN ({expr}) BETWEEN -2147483648 AND 2147483647 THEN CAST(({expr}) AS INTEGER) END)"


def le_double(blob: str, offset: int) -> str:
    """The little-endian double at 1-based byte ``offset`` of ``blob``; NULL when too short."""
    start = 2 * (offset - 1) + 1
    pairs = " || ".join(f"substr(hex({blob}), {start + 2 * k}, 2)" for k in range(7, -1, -1))
    bits = f"CAST('0x' || {pairs} AS UBIGINT)"
    e = f"(({bits} >> 52) & 2047)"
    m = f"({bits} & 4503599627370495)"
    mag = (f"(CASE WHEN {e} = 2047 THEN (CASE WHEN {m} = 0 THEN CAST('inf' AS DOUBLE) ELSE CAST('nan' AS DOUBLE) END) "
           f"WHEN {e} = 0 THEN CAST({m} AS DOUBLE) * pow(2.0, -1074) "
           f"ELSE CAST({m} + 4503599627370496 AS DOUBLE) * pow(2.0, CAST({e} AS INTEGER) - 1075) END)")
    return (f"(CASE WHEN octet_length({blob}) >= {offset + 7} THEN "
            f"(CASE WHEN ({bits} >> 63) = 1 THEN -{mag} ELSE {mag} END) END)")


def round_ratio(num: str, den: str, factor: int = 1) -> str:
    """``round(factor * num / den, 2)`` half up from the exact ratio of non-negative integers."""
    n = f"(CAST({num} AS HUGEINT) * {factor * 100})"
    d = f"CAST({den} AS HUGEINT)"
    return f"(CASE WHEN {d} <> 0 THEN CAST((2 * {n} + {d}) // (2 * {d}) AS DOUBLE) / 100.0 END)"


def utc(ts: str) -> str:
    """A zoned timestamp as a plain UTC timestamp."""
    return f"({ts} AT TIME ZONE 'UTC')"


def with_views(body: str, *views: tuple[str, str]) -> str:
    """``body`` preceded by ``WITH name AS (sql), ...``."""
    if not views:
        return body
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in views)
    return f"WITH {ctes}\n{body}"
