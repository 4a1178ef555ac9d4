"""Stored filing metadata: scope, selection, report links and naming.

The run scope is every requested company crossed with every requested form.
Selection never materializes that product: a filing is in scope when its
company is a requested company and its form a requested form, which is two
semi-joins against small distinct lists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import statement_table_name, url_folder

DEFAULT_ROOT = "https://filings.example.net"
DEFAULT_START = dt.date(2020, 1, 1)
DEFAULT_END = dt.date(2022, 1, 1)
DEFAULT_TOP_K = 10

# Companies are spread over so many buckets and the short form list is repeated
# once per bucket, so no task gets all companies of a form.
SCOPE_BUCKETS = 64


def scope_ciks(scope: DataFrame) -> DataFrame:
    return scope.select("cik").where(F.col("cik").isNotNull()).distinct()


def scope_forms(scope: DataFrame) -> DataFrame:
    """Requested forms with outer white space removed and upper-cased."""
    return (scope.select(F.upper(F.trim(F.col("filing_type"))).alias("form"))
            .where(F.col("form").isNotNull()).distinct())


def _bucket(cik: str) -> Column:
    return F.pmod(F.xxhash64(F.col(cik).cast("bigint")), F.lit(SCOPE_BUCKETS))


def _bucketed_forms(scope: DataFrame) -> DataFrame:
    """Every requested form once per bucket of companies."""
    buckets = F.sequence(F.lit(0).cast("bigint"), F.lit(SCOPE_BUCKETS - 1).cast("bigint"))
    return scope_forms(scope).withColumn("bucket", F.explode(buckets))


def in_scope(df: DataFrame, scope: DataFrame, cik: str = "cik",
             form: str = "filing_type") -> DataFrame:
    """Rows whose (cik, form) is a scope pair, by two semi-joins."""
    ciks = scope_ciks(scope).withColumnRenamed("cik", cik)
    forms = _bucketed_forms(scope).withColumnRenamed("form", form)
    return (df.join(ciks, cik, "left_semi").withColumn("bucket", _bucket(cik))
            .join(forms, ["bucket", form], "left_semi").select(*df.columns))


def scope_pairs(scope: DataFrame) -> DataFrame:
    """Every distinct requested company with every distinct requested form.

    An equi-join on the company's bucket gives the pairs, spread over many tasks.
    """
    ciks = scope_ciks(scope).withColumn("bucket", _bucket("cik"))
    return ciks.join(_bucketed_forms(scope), "bucket").select("cik", "form")


def request_manifest(scope: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """One filing-index request url per requested company and form."""
    url = F.concat(
        F.lit(root.rstrip("/") + "/cgi-bin/browse-filings?action=getcompany&CIK="),
        F.lpad(F.col("cik").cast("string"), 10, "0"),
        F.lit("&type="), F.replace(F.col("form"), F.lit("/"), F.lit("%2F")),
        F.lit("&dateb=&owner=exclude&start=0&output=&count=100"))
    return scope_pairs(scope).select("cik", "form", url.alias("url"))


def in_date_range(df: DataFrame, start: dt.date, end: dt.date,
                  column: str = "filing_date") -> DataFrame:
    """Inclusive on both ends."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def select_filings(filings: DataFrame, scope: DataFrame, start: dt.date = DEFAULT_START,
                   end: dt.date = DEFAULT_END) -> DataFrame:
    """Stored filings in scope and date range that have a report manifest link."""
    rows = in_date_range(filings.where(F.col("summary_link_xml").isNotNull()), start, end)
    return (in_scope(rows, scope)
            .select("filing_number", "cik", "filing_type", "filing_date", "summary_link_xml"))


def filing_reports(filings: DataFrame, links: DataFrame) -> DataFrame:
    """Every stored report link with its filing's company, form and date."""
    meta = filings.select("filing_number", "cik", "filing_type", "filing_date")
    return (links.join(meta, "filing_number", "inner")
            .select("filing_number", "cik", "filing_type", "filing_date", "report_pos",
                    "short_name", "report_url"))


def is_html_like(url: Column) -> Column:
    return F.coalesce(F.lower(url).contains(".htm"), F.lit(False))


def report_route(url: Column) -> Column:
    """``extract`` for ``.htm`` pages (any case); ``skip`` otherwise."""
    return F.when(F.coalesce(F.lower(url).endswith(".htm"), F.lit(False)),
                  F.lit("extract")).otherwise(F.lit("skip"))


def route_report_links(links: DataFrame) -> DataFrame:
    return links.select("filing_number", "report_pos", "report_url",
                        is_html_like(F.col("report_url")).alias("is_html_like"),
                        report_route(F.col("report_url")).alias("route"))


def latest_reports_top_k(reports: DataFrame, scope: DataFrame, start: dt.date = DEFAULT_START,
                         end: dt.date = DEFAULT_END, k: int | None = DEFAULT_TOP_K) -> DataFrame:
    """The K newest html-like report links per company and form in scope.

    Reports, not filings, are counted; ties are broken by filing number
    (descending) and position. ``k=None`` keeps every candidate.
    """
    candidates = in_scope(in_date_range(reports, start, end), scope).where(
        is_html_like(F.col("report_url")))
    order = Window.partitionBy("cik", "filing_type").orderBy(
        F.col("filing_date").desc(), F.col("filing_number").desc(), F.col("report_pos").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(order).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("cik", "filing_type", "rank", "filing_number", "filing_date",
                         "report_pos", "short_name", "report_url")


def statement_table_names(reports: DataFrame) -> DataFrame:
    """Name each report's statement table and flag collisions within a filing."""
    named = reports.withColumn("table_name", statement_table_name(
        F.col("filing_type"), F.col("filing_date"), F.col("short_name"), F.col("filing_number")))
    first = Window.partitionBy("filing_number", "table_name").orderBy("report_pos")
    status = (F.when(F.col("short_name").isNull(), F.lit("no_name"))
              .when(F.row_number().over(first) > 1, F.lit("duplicate"))
              .otherwise(F.lit("kept")))
    return named.select("filing_number", "report_pos", "table_name", status.alias("status"))


def filing_calendar(filings: DataFrame) -> DataFrame:
    """Filing activity per company, form and calendar year."""
    return (filings.groupBy("cik", "filing_type",
                            F.year("filing_date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_filings"),
                 F.min("filing_date").alias("first_date"),
                 F.max("filing_date").alias("last_date"),
                 F.count("summary_link_xml").alias("n_with_reports")))


def filing_amendments(filings: DataFrame) -> DataFrame:
    """Pair each amended annual report with the annual report it amends.

    An as-of lookup: within a company, filings are ordered by date with
    originals before amendments of the same date, and each amendment takes
    the last original seen so far. The window is partitioned by company and
    only carries 10-K and 10-K/A rows.
    """
    rows = (filings.where(F.col("filing_type").isin("10-K", "10-K/A"))
            .select("filing_number", "cik", "filing_date",
                    (F.col("filing_type") == "10-K/A").alias("is_amendment")))
    original = F.when(~F.col("is_amendment"),
                      F.struct(F.col("filing_number").alias("n"), F.col("filing_date").alias("d")))
    order = (Window.partitionBy("cik")
             .orderBy("filing_date", "is_amendment", "filing_number")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("orig", F.last(original, ignorenulls=True).over(order))
    return (found.where(F.col("is_amendment"))
            .select("filing_number", "cik", "filing_date",
                    F.col("orig.n").alias("original_filing_number"),
                    F.col("orig.d").alias("original_date"),
                    F.datediff("filing_date", F.col("orig.d")).cast("int").alias("days_after")))


def summary_link_check(filings: DataFrame) -> DataFrame:
    """Filings whose manifest link is not the filing folder's manifest."""
    expected = F.concat(url_folder(F.col("document_link_html")), F.lit("/FilingSummary.xml"))
    expected = F.when(F.col("document_link_html").contains("/"), expected).otherwise(
        F.lit("FilingSummary.xml"))
    rows = filings.where(F.col("summary_link_xml").isNotNull()).withColumn("expected", expected)
    return (rows.where(~F.col("summary_link_xml").eqNullSafe(F.col("expected")))
            .select("filing_number", "cik", "filing_type", "summary_link_xml", "expected"))


def approx_distinct_filers(filings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct filing companies per form and year (HyperLogLog++)."""
    return (filings.groupBy("filing_type", F.year("filing_date").cast("int").alias("year"))
            .agg(F.approx_count_distinct("cik", rsd).alias("n_filers"),
                 F.count(F.lit(1)).alias("n_filings")))
