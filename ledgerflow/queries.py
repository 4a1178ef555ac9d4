"""Named queries: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the stored tables as ``<name>.parquet``
(``run_scope``, ``landed_pages``, ``filing_list``, ``individual_report_links``,
``report_cells``, ``statement_facts``, ``archived_cells``, ``segment_pages``). Each function reads only the tables it
needs, with explicit schemas, and returns a lazy plan unless a job has to write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import (analytics, catalog, checks, facts,
                                  filings, peers, questions, segments)
from ledgerflow.plans import normalize_job, repair
from ledgerflow.session import new_run_dir
from ledgerflow.sources import pages
from ledgerflow.sources.tables import FilingTables, table_path


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return FilingTables(spark, root).statement_facts


# ---- restatement-aware views of normalized facts ---------------------------

def latest_value_per_period(spark: SparkSession, root: str) -> DataFrame:
    """Value of every company/statement/period/metric from the latest filing."""
    return facts.latest_value_per_period(_facts(spark, root))


def stacked_statement_periods(spark: SparkSession, root: str) -> DataFrame:
    """All filings of a statement kind stacked, identical periods collapsed."""
    return facts.stacked_statement_periods(_facts(spark, root))


def restatement_report(spark: SparkSession, root: str) -> DataFrame:
    """Periods whose figures differ between filings, first and latest values."""
    return facts.restatement_report(_facts(spark, root))


def filing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days between each filing's period end and its filing date."""
    return facts.filing_lag(_facts(spark, root))


def metric_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Usage of each metric name per statement kind."""
    return facts.metric_catalog(_facts(spark, root))


def text_valued_cells(spark: SparkSession, root: str) -> DataFrame:
    """Normalized cells whose text is not a number, for review."""
    return facts.text_valued_cells(_facts(spark, root))


def wide_statements(spark: SparkSession, root: str) -> DataFrame:
    """Each statement period as one row with a map of its line items."""
    return facts.wide_statements(_facts(spark, root))


def scan_statement(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Stored facts of the named tables (every table when ``names`` is None)."""
    return facts.scan_statement(_facts(spark, root), names)


def canonical_balance_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Balance-sheet facts with drifting line names mapped to one name."""
    return facts.canonical_balance_metrics(_facts(spark, root))


# ---- histories and measures ------------------------------------------------

def income_history(spark: SparkSession, root: str) -> DataFrame:
    """Annual income history per company from the latest complete filing."""
    return analytics.income_history(_facts(spark, root))


def income_cash_flow_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each filing's income statement joined to its cash-flow statement by period."""
    return analytics.income_cash_flow_periods(_facts(spark, root))


def previous_period_values(spark: SparkSession, root: str) -> DataFrame:
    """Working-capital items next to their previous balance-date values."""
    return analytics.previous_period_values(_facts(spark, root))


def financial_kpis(spark: SparkSession, root: str) -> DataFrame:
    """EBITDA, margin, tax rate, capex and working-capital measures per year."""
    return analytics.financial_kpis(_facts(spark, root))


def effective_tax_rate(spark: SparkSession, root: str) -> DataFrame:
    """Annual effective tax rate per company and fiscal year."""
    return analytics.effective_tax_rate(_facts(spark, root))


def ebitda(spark: SparkSession, root: str) -> DataFrame:
    """EBITDA per company and fiscal year."""
    return analytics.ebitda(_facts(spark, root))


def ebitda_margin(spark: SparkSession, root: str) -> DataFrame:
    """EBITDA margin in whole percent per company and fiscal year."""
    return analytics.ebitda_margin(_facts(spark, root))


def capital_expenditure(spark: SparkSession, root: str) -> DataFrame:
    """Capital expenditure (negative) per company and fiscal year."""
    return analytics.capital_expenditure(_facts(spark, root))


def working_capital(spark: SparkSession, root: str) -> DataFrame:
    """Working capital per company and balance date."""
    return analytics.working_capital(_facts(spark, root))


def change_in_working_capital(spark: SparkSession, root: str) -> DataFrame:
    """Change in working capital from the previous balance date."""
    return analytics.change_in_working_capital(_facts(spark, root))


def non_cash_working_capital(spark: SparkSession, root: str) -> DataFrame:
    """Non-cash working capital per company and balance date."""
    return analytics.non_cash_working_capital(_facts(spark, root))


def change_in_non_cash_working_capital(spark: SparkSession, root: str) -> DataFrame:
    """Change in non-cash working capital from the previous balance date."""
    return analytics.change_in_non_cash_working_capital(_facts(spark, root))


def discrete_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Fourth-quarter figures from annual and nine-month values."""
    return analytics.discrete_quarters(_facts(spark, root))


def quarterly_history(spark: SparkSession, root: str) -> DataFrame:
    """Discrete quarter values of every income metric, reported or derived."""
    return analytics.quarterly_history(_facts(spark, root))


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year revenue growth from the income history."""
    return analytics.revenue_growth(analytics.income_history(_facts(spark, root)))


def kpi_screen(spark: SparkSession, root: str, top_n: int = 20) -> DataFrame:
    """Top companies by EBITDA margin in each fiscal year."""
    return analytics.kpi_screen(analytics.ebitda_margin(_facts(spark, root)), top_n)


def peer_kpi_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of EBITDA margin and tax rate per fiscal year."""
    kpis = analytics.financial_kpis(_facts(spark, root), ordered=False)
    return analytics.peer_kpi_percentiles(kpis)


def revenue_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Linear revenue trend per company and next-year forecast."""
    return analytics.revenue_trend_forecast(analytics.income_history(_facts(spark, root)))


# ---- checks ------------------------------------------------------------------

def balance_sheet_check(spark: SparkSession, root: str) -> DataFrame:
    """Balance columns where assets differ from liabilities and equity."""
    return checks.balance_sheet_check(_facts(spark, root))


def income_statement_check(spark: SparkSession, root: str) -> DataFrame:
    """Income-statement columns whose subtotals do not add up."""
    return checks.income_statement_check(_facts(spark, root))


def cross_statement_check(spark: SparkSession, root: str) -> DataFrame:
    """Periods where income and cash-flow statements disagree on net income."""
    return checks.cross_statement_check(_facts(spark, root))


# ---- catalog -----------------------------------------------------------------

def list_tables(spark: SparkSession, root: str) -> DataFrame:
    """Catalog of statement tables in the raw and normalized layers."""
    t = FilingTables(spark, root)
    return catalog.list_tables(t.report_cells, t.statement_facts)


def describe_tables(spark: SparkSession, root: str) -> DataFrame:
    """Column listing of every normalized statement."""
    return catalog.describe_tables(_facts(spark, root))


def missing_tables(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables absent from the normalized layer."""
    t = FilingTables(spark, root)
    return catalog.missing_tables(t.report_cells, t.statement_facts)


def statement_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Core statements held per filing in either layer."""
    t = FilingTables(spark, root)
    return catalog.statement_coverage(t.report_cells, t.statement_facts)


def reference_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw table with its company, filing and report link."""
    t = FilingTables(spark, root)
    return catalog.reference_table(t.report_cells, t.filing_list, t.report_links)


# ---- filing metadata ---------------------------------------------------------

def filing_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Filing activity per company, form and year."""
    return filings.filing_calendar(FilingTables(spark, root).filing_list)


def filing_amendments(spark: SparkSession, root: str) -> DataFrame:
    """Amended annual reports paired with the report they amend."""
    return filings.filing_amendments(FilingTables(spark, root).filing_list)


def summary_link_check(spark: SparkSession, root: str) -> DataFrame:
    """Filings whose manifest link is not their folder's manifest."""
    return filings.summary_link_check(FilingTables(spark, root).filing_list)


def approx_distinct_filers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct filing companies per form and year."""
    return filings.approx_distinct_filers(FilingTables(spark, root).filing_list)


def filing_reports(spark: SparkSession, root: str) -> DataFrame:
    """Stored report links with their filing's company, form and date."""
    t = FilingTables(spark, root)
    return filings.filing_reports(t.filing_list, t.report_links)


def route_report_links(spark: SparkSession, root: str) -> DataFrame:
    """Extract-or-skip decision for every stored report link."""
    return filings.route_report_links(FilingTables(spark, root).report_links)


def latest_reports_top_k(spark: SparkSession, root: str, start=filings.DEFAULT_START,
                         end=filings.DEFAULT_END, k: int | None = filings.DEFAULT_TOP_K
                         ) -> DataFrame:
    """The K newest report links per company and form in scope."""
    t = FilingTables(spark, root)
    reports = filings.filing_reports(t.filing_list, t.report_links)
    return filings.latest_reports_top_k(reports, t.run_scope, start, end, k)


def statement_table_names(spark: SparkSession, root: str) -> DataFrame:
    """Statement table name and collision status of every stored report."""
    t = FilingTables(spark, root)
    return filings.statement_table_names(filings.filing_reports(t.filing_list, t.report_links))


def select_filings(spark: SparkSession, root: str, start=filings.DEFAULT_START,
                   end=filings.DEFAULT_END) -> DataFrame:
    """Stored filings in scope and date range with a manifest link."""
    t = FilingTables(spark, root)
    return filings.select_filings(t.filing_list, t.run_scope, start, end)


def request_manifest(spark: SparkSession, root: str,
                     url_root: str = filings.DEFAULT_ROOT) -> DataFrame:
    """One filing-index request url per requested company and form."""
    return filings.request_manifest(FilingTables(spark, root).run_scope, url_root)


# ---- landed documents --------------------------------------------------------

def scan_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents, one row per url from its earliest fetch."""
    return pages.scan_pages(FilingTables(spark, root).landed_pages)


def refetched_pages(spark: SparkSession, root: str) -> DataFrame:
    """Urls landed more than once, and whether their content changed."""
    return pages.refetched_pages(FilingTables(spark, root).landed_pages)


def landed_page_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Size and freshness of the landed documents per kind."""
    return pages.landed_page_inventory(FilingTables(spark, root).landed_pages)


# ---- normalization of raw statement cells -----------------------------------


# ---- jobs that write -----------------------------------------------------------
#
# Each call runs the job in a fresh warehouse below the shared checkpoint
# folder, seeded with the stored tables of ``root``, and returns what the job
# stored or reported.


# ---- streaming ---------------------------------------------------------------------
#
# Each call streams ``landed_pages`` of ``root`` through the job until every
# available file is processed, then returns the job's result table.


# ---- metric names and units ----------------------------------------------------------


def _n_amounts(spark: SparkSession, root: str) -> int:
    """At most so many amounts are stored or still to be normalized."""
    t = FilingTables(spark, root)
    return t.statement_facts.count() + t.report_cells.count()


# ---- checks of what is stored, and further questions ------------------------------------

def misprint_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Printed amounts that break a statement's checks, and what other filings give instead."""
    return checks.misprint_corrections(_facts(spark, root))


def segment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and share of every business segment per company and year."""
    return segments.segment_mix(FilingTables(spark, root).segment_pages)


def sql_metric_lookup(spark: SparkSession, root: str, metrics=tuple(analytics.INCOME_HISTORY_METRICS),
                      ciks=None, start=None, end=None) -> DataFrame:
    """Chosen metrics of chosen companies between two dates, asked in SQL."""
    return questions.metric_lookup(spark, root, metrics, ciks, start, end)
