"""Revenue by business segment, from segment report pages.

A page lists the company's total first. A line such as ``Cloud Services
[Member]`` then opens a segment, whose own lines follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import amounts, periods
from ledgerflow.functions.text import trim_ws
from ledgerflow.operators.documents import page_cells, parse_report_pages
from ledgerflow.operators.scaling import scale_of_title
from ledgerflow.sources.pages import first_fetches

MEMBER = "[Member]"


def segment_revenue(cells: DataFrame) -> DataFrame:
    """Yearly revenue amounts of every segment named in the cells of segment pages."""
    line = Window.partitionBy("url", "row_pos")
    page = Window.partitionBy("url")
    is_label = F.col("col_pos") == 0
    opened = F.when(is_label & F.endswith("raw_text", F.lit(MEMBER)),
                    F.upper(trim_ws(F.expr(f"left(raw_text, length(raw_text) - {len(MEMBER)})"))))
    period = periods.period_label(F.col("header"))
    value = amounts.signed_amount(F.col("raw_text"), amounts.parse_amount(amounts.value_text(F.col("raw_text"))))
    scale = scale_of_title(F.coalesce("title", F.lit("")), r"\$")
    return (cells
            .withColumn("label", F.max(F.when(is_label, F.col("raw_text"))).over(line))
            .withColumn("title", F.max(F.when(is_label, F.array_join("header", "\n"))).over(page))
            .withColumn("segment", F.last(opened, ignorenulls=True).over(page.orderBy("row_pos")))
            .where(~is_label & F.col("segment").isNotNull() & F.col("label").rlike(r"(?i)^revenue\s*:?$")
                   & (periods.duration_months(period) == 12))
            .select("url", "row_pos", "col_pos", "cik", "filing_number", "filing_date", "segment",
                    periods.period_end_date(period).alias("date"), amounts.amount(value * scale).alias("revenue"))
            .where("date is not null and revenue is not null"))


def segment_mix(pages: DataFrame) -> DataFrame:
    """Each segment's revenue and share per company and year.

    All segments of a year come from the latest filing that reports it, so
    that segments from before and after a reorganization don't mix.
    """
    parsed = parse_report_pages(first_fetches(pages))
    year = Window.partitionBy("cik", "date")
    latest = F.max(F.struct("filing_date", "filing_number")).over(year)
    revenue = (segment_revenue(page_cells(parsed, "cik", "filing_number", "filing_date"))
               .withColumn("latest", latest).where(F.struct("filing_date", "filing_number") == F.col("latest"))
               .groupBy("cik", "date", "segment")
               .agg(F.first("filing_number").alias("filing_number"),
                    F.min_by("revenue", F.struct("url", "row_pos", "col_pos")).alias("revenue")))
    total = F.sum("revenue").over(year).cast("double")
    share = F.lit(100.0) * F.col("revenue").cast("double") / F.nullif(total, F.lit(0.0))
    return revenue.withColumn("share_pct", share)
