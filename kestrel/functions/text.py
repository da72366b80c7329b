"""Column expressions for cutting text into tokens.

All of them run inside the JVM (no Python per row) and keep whole lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def words(col: str | Column) -> Column:
    """Maximal runs of non-space (U+0020) characters, in order, as an array."""
    return F.filter(F.split(_c(col), " ", -1), lambda t: t != "")


def tokens_space_tab(col: str | Column) -> Column:
    """Maximal runs of characters other than space and tab."""
    return F.filter(F.split(_c(col), "[ \t]", -1), lambda t: t != "")


def split_keep_empty(col: str | Column, sep: str = " ") -> Column:
    """Pieces between every single separator, after trailing separators are removed.

    Empty pieces between adjacent separators (and before a leading one) are
    kept; a line of only separators gives no pieces. ``sep`` is literal.
    """
    lit = re.escape(sep)
    trimmed = F.regexp_replace(_c(col), f"(?:{lit})+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, lit, -1))


def fields(col: str | Column, sep: str) -> Column:
    """All fields between literal separators, trailing empty fields included."""
    return F.split(_c(col), re.escape(sep), -1)


def field(arr: Column, i: int) -> Column:
    """Field ``i`` counting from 0, or from the end when negative; null if absent."""
    if i >= 0:
        return F.get(arr, i)
    return F.get(arr, F.size(arr) + F.lit(i))


def is_integer_text(col: Column) -> Column:
    """Plain base-10 integer text: digits with an optional leading minus."""
    return F.coalesce(col.rlike(r"^-?[0-9]+$"), F.lit(False))


def strip_brackets(col: Column) -> Column:
    """Remove one leading '[' and one trailing ']'."""
    return F.regexp_replace(F.regexp_replace(col, r"^\[", ""), r"\]$", "")


def strip_spaces(col: str) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")
