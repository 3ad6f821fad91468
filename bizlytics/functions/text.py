"""Cleaning raw till and dispatch text: null markers, unit suffixes and id lists.

All functions return Columns built from Spark's built-in expressions, so they run inside
whole-stage code generation and never fail on malformed text: bad values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that mean "no value" in raw text columns.
NULL_MARKERS = ("", "null")

# Unit suffixes written after measures in the dispatch table, longest spelling first.
DISTANCE_UNITS = ("km",)
DURATION_UNITS = ("minutes", "minute", "mins")

MEASURE_TYPE = "decimal(18,4)"

# An optionally signed run of digits: the only token text an id list reads as a number.
INTEGER_TOKEN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c, markers=NULL_MARKERS) -> Column:
    """True when the text is neither null nor one of the null markers (exact text)."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*markers)


def blank_to_null(c, markers=NULL_MARKERS, trim: bool = False) -> Column:
    """The text unchanged, or null when it is null or a marker (optionally after trimming)."""
    c = _col(c)
    probe = F.trim(c) if trim else c
    return F.when(probe.isNotNull() & ~probe.isin(*markers), c)


def strip_unit(c, units) -> Column:
    """Remove surrounding spaces and one trailing unit (with any spacing) from a measure."""
    alternatives = "|".join(units)
    return F.trim(F.regexp_replace(F.trim(_col(c)), rf"\s*({alternatives})\s*$", ""))


def parse_measure(c, units, dtype: str = MEASURE_TYPE) -> Column:
    """Read a measure such as '13.4 km' or '25mins' as a decimal; null if not a number."""
    return strip_unit(c, units).try_cast(dtype)


def parse_timestamp(c) -> Column:
    """Read 'YYYY-MM-DD HH:MM:SS' text as a timestamp without time zone; null if unparseable."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), text.try_cast("timestamp_ntz"))


def id_list(c, sep: str = ",") -> Column:
    """Parse a delimited id list into array<bigint>.

    Tokens are trimmed, empty and non-integer tokens are dropped, order and repeats are kept.
    Null, '' and 'null' give an empty array, never null. Only tokens shaped like integers reach
    the cast: a failed cast is far slower than a pattern test, and most raw lists are markers.
    """
    tokens = F.split(F.coalesce(_col(c), F.lit("")), sep)
    ids = F.transform(tokens, lambda t: F.when(F.trim(t).rlike(INTEGER_TOKEN), F.trim(t).try_cast("bigint")))
    return F.filter(ids, lambda x: x.isNotNull())


def raw_tokens(c, sep: str = ",", markers=NULL_MARKERS) -> Column:
    """Split a list at every separator without trimming; empty array when the text is absent."""
    c = _col(c)
    return F.when(is_present(c, markers), F.split(c, sep)).otherwise(F.array().cast("array<string>"))


def map_codes(c, rules, default: str | None = None, how: str = "endswith") -> Column:
    """Label a code by the first matching rule.

    ``rules`` is a sequence of ``(patterns, label)``; a code matches when it ends with (or starts
    with, for ``how='startswith'``) any of the patterns. Matching is case-sensitive; null codes
    and codes matching no rule get ``default``.
    """
    c = _col(c)
    expr = None
    for patterns, label in rules:
        if isinstance(patterns, str):
            patterns = (patterns,)
        cond = F.lit(False)
        for p in patterns:
            cond = cond | (c.endswith(p) if how == "endswith" else c.startswith(p))
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def normalize_nulls(df, cols, markers=NULL_MARKERS, trim: bool = False):
    """The DataFrame with null markers in ``cols`` turned into real nulls."""
    return df.withColumns({c: blank_to_null(c, markers, trim) for c in cols})


def parse_measures(df, units_by_col: dict, dtype: str = MEASURE_TYPE, suffix: str = ""):
    """The DataFrame with each measure column read as a decimal (``parse_measure``).

    With a ``suffix`` the parsed values go to new columns ``<col><suffix>`` instead.
    """
    return df.withColumns({f"{c}{suffix}": parse_measure(c, units, dtype) for c, units in units_by_col.items()})
