"""Text normalizers as native Spark column expressions.

``clean`` trims U+0020 spaces, collapses each run of ASCII whitespace
(space, tab, newline, vertical tab, form feed, carriage return) into one
space and upper-cases; an empty result becomes NULL.  Trimming runs first,
so a leading tab survives as one leading space, as in the source system.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"\s+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean(col: Column | str) -> Column:
    """Upper-cased, whitespace-collapsed code or name; '' becomes NULL."""
    return F.nullif(F.upper(F.regexp_replace(F.trim(_c(col)), _WS, " ")), F.lit(""))


def clean_text(col: Column | str) -> Column:
    """Like :func:`clean` but keeps the case (free-text remarks)."""
    return F.nullif(F.regexp_replace(F.trim(_c(col)), _WS, " "), F.lit(""))


def candidate_key(col: Column | str) -> Column:
    """Key used to group spelling variants: underscores count as spaces."""
    return clean(F.regexp_replace(_c(col), "_", " "))


def match_key_base(col: Column | str) -> Column:
    """Fuzzy-match key before abbreviation expansion: only [A-Z0-9] survive."""
    up = F.upper(_c(col))
    return F.trim(F.regexp_replace(F.regexp_replace(up, "[^A-Z0-9]+", " "), _WS, " "))


def expand_tokens(key: Column, abbreviations: Column) -> Column:
    """Replace each space-separated token found in ``abbreviations`` (a map column).

    The expanded key is re-collapsed; an empty key becomes NULL.
    """
    tokens = F.split(key, " ")
    expanded = F.transform(tokens, lambda t: F.coalesce(F.try_element_at(abbreviations, t), t))
    joined = F.array_join(expanded, " ")
    return F.nullif(F.trim(F.regexp_replace(joined, _WS, " ")), F.lit(""))
