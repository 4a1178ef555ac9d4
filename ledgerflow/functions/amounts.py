"""Reading statement cells as amounts, and the rounding the measures use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import empty_to_null, trim_ws
from ledgerflow.sources.tables import AMOUNT

# Symbols removed from a value cell before it is read as a number.
VALUE_SYMBOLS = "$()%,"

NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def value_text(raw_text: Column) -> Column:
    """Cell text without ``$ ( ) % ,``, trimmed; NULL when nothing remains."""
    return empty_to_null(trim_ws(F.translate(raw_text, VALUE_SYMBOLS, "")))


def parse_amount(text: Column) -> Column:
    """A decimal(28,6) when the text is a plain number (sign, digits, fraction)."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(AMOUNT))


def signed_amount(raw_text: Column, amount: Column) -> Column:
    """Negative when the displayed cell was parenthesized."""
    return F.when(F.instr(raw_text, "(") > 0, -amount).otherwise(amount).cast(AMOUNT)


def to_integer(amount: Column) -> Column:
    """Amount truncated toward zero."""
    return amount.cast("long")


def half_away(x: Column) -> Column:
    """Round a double half away from zero: sign(x) * floor(|x| + 0.5)."""
    return F.signum(x) * F.floor(F.abs(x) + F.lit(0.5))


def as_double(col: Column) -> Column:
    return col.cast("double")


def scaled_ratio(numerator: Column, denominator: Column, scale: float) -> Column:
    """``half_away(scale * n / d)`` on doubles; NULL on a NULL or zero divisor."""
    n = as_double(numerator)
    d = as_double(denominator)
    return F.when(d.isNotNull() & (d != F.lit(0.0)),
                  half_away(F.lit(float(scale)) * n / d).cast("double"))


def amount(col: Column) -> Column:
    """Cast an arithmetic result back to the stored amount type."""
    return col.cast(AMOUNT)
