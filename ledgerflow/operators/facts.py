"""Views over normalized statement facts.

``statement_facts`` holds one row per (table, period column, metric). The
same period appears in several filings (a 10-K shows three years of flows),
later filings restate earlier ones, and an interrupted write can leave exact
copies of rows. The operators here resolve those: the latest filing's value
per period, every distinct reported value side by side, restatement reports,
and exact-copy repair.

"Latest filing" is always the highest ``filing_date``, then the highest
``filing_number``. It is computed with ``max_by`` over a struct ordering
key, an aggregate with a map-side partial step, so a company holding a
large share of the rows never funnels through one sort or one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import BALANCE, statement_kind

FACT_KEY = ["table_name", "col_pos", "metric"]
PERIOD_GROUP = ["cik", "statement", "date", "duration_months", "metric"]


def with_statement(facts: DataFrame) -> DataFrame:
    """Add ``statement``: the table's short name trimmed and upper-cased."""
    return facts.withColumn("statement", statement_kind(F.col("short_name")))


def distinct_facts(facts: DataFrame) -> DataFrame:
    """One row per fact key; stored rows sharing a key are exact copies."""
    return facts.dropDuplicates(FACT_KEY)


def latest_order() -> Column:
    """Ordering key of a fact: later filing first, then the lower row position."""
    return F.struct(F.col("filing_date"), F.col("filing_number"), (-F.col("row_pos")).alias("r"))


def earliest_order() -> Column:
    return F.struct(F.col("filing_date"), F.col("filing_number"), F.col("row_pos"))


def dated_values(facts: DataFrame) -> DataFrame:
    return (with_statement(facts)
            .where(F.col("date").isNotNull() & F.col("value").isNotNull()))


def latest_value_per_period(facts: DataFrame) -> DataFrame:
    """Per company, statement, period and metric: the latest filing's value."""
    rows = dated_values(facts)
    picked = F.max_by(F.struct("value", "filing_number"), latest_order())
    return (rows.groupBy(*PERIOD_GROUP)
            .agg(picked.alias("p"), F.count_distinct("filing_number").alias("n_filings"))
            .select(*PERIOD_GROUP, F.col("p.value").alias("value"),
                    F.col("p.filing_number").alias("filing_number"), "n_filings"))


def stacked_statement_periods(facts: DataFrame) -> DataFrame:
    """Distinct (company, statement, period, metric, value) with filing counts.

    Identical overlapping periods collapse; a restated value stays as a
    separate row.
    """
    rows = with_statement(facts).where(F.col("date").isNotNull())
    keys = PERIOD_GROUP + ["value"]
    return rows.groupBy(*keys).agg(F.count_distinct("filing_number").alias("n_filings"))


def restatement_report(facts: DataFrame) -> DataFrame:
    """Periods whose value differs between filings: first and latest values."""
    rows = dated_values(facts)
    first = F.min_by(F.struct("value", "filing_number"), earliest_order())
    latest = F.max_by(F.struct("value", "filing_number"), latest_order())
    grouped = (rows.groupBy(*PERIOD_GROUP)
               .agg(first.alias("f"), latest.alias("l"),
                    F.count_distinct("value").alias("n_values"),
                    F.count_distinct("filing_number").alias("n_filings")))
    return (grouped.where(F.col("n_values") >= 2)
            .select(*PERIOD_GROUP,
                    F.col("f.value").alias("first_value"),
                    F.col("f.filing_number").alias("first_filing_number"),
                    F.col("l.value").alias("latest_value"),
                    F.col("l.filing_number").alias("latest_filing_number"),
                    "n_values", "n_filings"))


def filing_lag(facts: DataFrame) -> DataFrame:
    """Days between each filing's latest period end and its filing date."""
    per_filing = (facts.where(F.col("date").isNotNull())
                  .groupBy("filing_number")
                  .agg(F.max("cik").alias("cik"), F.max("filing_type").alias("filing_type"),
                       F.max("filing_date").alias("filing_date"),
                       F.max("date").alias("period_end")))
    return per_filing.select(
        "filing_number", "cik", "filing_type", "filing_date", "period_end",
        F.datediff("filing_date", "period_end").cast("int").alias("lag_days"))


def metric_catalog(facts: DataFrame) -> DataFrame:
    """How widely each metric name is used per statement kind."""
    rows = with_statement(distinct_facts(facts))
    return (rows.groupBy("statement", "metric")
            .agg(F.count_distinct("cik").alias("n_companies"),
                 F.count_distinct("table_name").alias("n_tables"),
                 F.count("value").alias("n_values"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"),
                 F.count_distinct("value_type").cast("int").alias("n_types")))


def text_valued_cells(facts: DataFrame) -> DataFrame:
    """Cells whose text could not be read as a number."""
    return (facts.where(F.col("value_text").isNotNull() & F.col("value").isNull())
            .select("table_name", "col_pos", "metric", "cik", "label", "value_text", "value_type")
            .dropDuplicates(FACT_KEY))


def wide_statements(facts: DataFrame) -> DataFrame:
    """One row per statement period carrying all its line items in a map.

    A map keeps the open-ended set of metric names without a global pivot; a
    period holds one table column's line items, so the collected list is
    bounded by the size of one statement.
    """
    rows = distinct_facts(facts)
    grouped = (rows.groupBy("table_name", "col_pos")
               .agg(F.max("cik").alias("cik"), F.max("filing_number").alias("filing_number"),
                    F.max("short_name").alias("short_name"),
                    F.max("period_label").alias("period_label"),
                    F.max("date").alias("date"),
                    F.max("duration_months").alias("duration_months"),
                    F.map_from_entries(F.collect_list(F.struct("metric", "value_text")))
                    .alias("items")))
    return grouped.withColumn("n_items", F.size("items").cast("int"))


def scan_statement(facts: DataFrame, names: list[str] | None) -> DataFrame:
    """Stored facts of the named tables, repeated rows included.

    ``names=None`` reads every table.
    """
    rows = facts if names is None else facts.where(F.col("table_name").isin(list(names)))
    return rows.select("table_name", "col_pos", "metric", "date", "duration_months",
                       "value_text", "value", "signed_value", "value_type")


PPE_PREFIX = "property_and_equipment_net_of_accumulated_depreciation"


def canonical_metric(metric: Column) -> Column:
    """Stable name for balance lines whose names drift between filings.

    The net property line carries the two accumulated-depreciation amounts in
    its label, so its name changes every filing; its prefix is kept instead.
    """
    return F.when(metric.startswith(PPE_PREFIX), F.lit(PPE_PREFIX)).otherwise(metric)


def canonical_balance_metrics(facts: DataFrame) -> DataFrame:
    rows = (with_statement(facts).where(F.col("statement") == BALANCE)
            .dropDuplicates(FACT_KEY))
    return rows.select("table_name", "col_pos", "metric", "cik", "filing_number", "filing_date",
                       "date", canonical_metric(F.col("metric")).alias("canonical"), "value")


DEDUPE_COLUMNS = ["table_name", "col_pos", "metric", "cik", "filing_number", "date",
                  "duration_months", "value_text", "value", "signed_value", "value_type"]


def fact_copies(facts: DataFrame) -> DataFrame:
    """Every distinct fact row once, with the number of stored copies."""
    all_columns = facts.columns
    return facts.groupBy(*all_columns).agg(F.count(F.lit(1)).alias("n_copies"))


def dedupe_summary(copies: DataFrame) -> DataFrame:
    return copies.select(*DEDUPE_COLUMNS, "n_copies")


def fact_conflicts(copies: DataFrame) -> DataFrame:
    """Fact keys held by two or more different rows."""
    return (copies.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") > 1))
