"""Column expressions shared by the corpus operators.

A word is a run of characters other than ASCII white space. All expressions
treat a missing text like an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column) -> Column:
    """The text, with a missing one read as empty."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.regexp_extract_all(whole_text(text), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def uniform(*key: Column | str) -> Column:
    """A number above 0 and below 1 that depends on the key alone."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
