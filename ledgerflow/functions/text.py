"""Text column expressions: trimming, entity decoding, slugs and names.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming cell text: ASCII white
# space, the information separators, NEL and every Unicode space separator
# (NBSP, thin spaces, ideographic space, line and paragraph separators).
_WS = r"[\s\x1c-\x1f\x85\p{Z}]"

# Symbols removed from statement cells before they are read.
STATEMENT_SYMBOLS = "$()%"

# Statement kinds the analyses look for, as ``statement`` values.
INCOME = "INCOME STATEMENTS"
CASH_FLOWS = "CASH FLOWS STATEMENTS"
BALANCE = "BALANCE SHEETS"


def trim_ws(col: Column) -> Column:
    """Remove outer white space, NBSP and other Unicode spaces included."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def empty_to_null(col: Column) -> Column:
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)


def statement_kind(short_name: Column) -> Column:
    """Statement kind of a table: its short name trimmed and upper-cased."""
    return F.upper(F.trim(short_name))


def decode_entities(col: Column) -> Column:
    """Decode the HTML character references used by landed pages.

    Named references for markup characters and spaces, plus decimal and hex
    references for the no-break space. ``&amp;`` goes last so that an encoded
    ampersand is not decoded twice.
    """
    out = col
    for entity, char in (("&nbsp;", "\u00a0"), ("&#160;", "\u00a0"), ("&#xa0;", "\u00a0"),
                         ("&#xA0;", "\u00a0"), ("&lt;", "<"), ("&gt;", ">"),
                         ("&quot;", '"'), ("&#34;", '"'), ("&#39;", "'"), ("&apos;", "'"),
                         ("&#38;", "&"), ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def strip_tags(col: Column) -> Column:
    return F.regexp_replace(col, r"<[^>]*>", "")


def html_text(col: Column) -> Column:
    """Visible text of an HTML fragment: tags removed, entities decoded, trimmed."""
    return trim_ws(decode_entities(strip_tags(col)))


def strip_symbols(col: Column) -> Column:
    """Drop ``$ ( ) %`` from a statement cell, as the normalized layer does."""
    return F.translate(col, STATEMENT_SYMBOLS, "")


def clean_label(raw_text: Column) -> Column:
    """Line-item label: symbols removed, trimmed, NULL when nothing remains."""
    return empty_to_null(trim_ws(strip_symbols(raw_text)))


def metric_slug(label: Column) -> Column:
    """Metric name of a label.

    Each run of characters that are not Unicode letters, digits or ``_``
    becomes ``_``, outer ``_`` are removed and the result is lower-cased.
    A NULL label gives ``none``, a label with nothing left gives ``unnamed``.
    """
    slug = F.lower(F.regexp_replace(F.regexp_replace(label, r"[^\p{L}\p{N}_]+", "_"),
                                    r"^_+|_+$", ""))
    return (F.when(label.isNull(), F.lit("none"))
            .when(slug == F.lit(""), F.lit("unnamed"))
            .otherwise(slug))


def clean_short_name(col: Column) -> Column:
    """Report short name: runs outside ASCII letters and digits become one space;
    trailing space is removed, leading space kept."""
    return F.rtrim(F.regexp_replace(col, r"[^A-Za-z0-9]+", " "))


def alnum_only(col: Column) -> Column:
    """Letters and digits only (any script)."""
    return F.regexp_replace(col, r"[^\p{L}\p{N}]", "")


def digits_only(col: Column) -> Column:
    return F.regexp_replace(col, r"[^0-9]", "")


def statement_table_name(filing_type: Column, filing_date: Column, short_name: Column,
                         filing_number: Column) -> Column:
    """Name of a stored statement table.

    Form, filing date as ``yyyy_MM_dd`` without a separator, then
    ``_short name_filing number``; every run of characters other than ASCII
    letters and digits becomes ``_`` and outer ``_`` are removed. NULL when
    the short name is NULL.
    """
    joined = F.concat(filing_type, F.date_format(filing_date, "yyyy_MM_dd"), F.lit("_"),
                      short_name, F.lit("_"), filing_number.cast("string"))
    return F.regexp_replace(F.regexp_replace(joined, r"[^A-Za-z0-9]+", "_"), r"^_+|_+$", "")


def url_root(url: Column) -> Column:
    """Scheme and host of an absolute url, e.g. ``https://host.example``."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def url_folder(url: Column) -> Column:
    """Everything up to (not including) the last ``/``."""
    return F.regexp_replace(url, r"/[^/]*$", "")
