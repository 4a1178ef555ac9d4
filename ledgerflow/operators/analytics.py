"""Multi-year histories and financial measures.

Flow measures come from a filing's income statement and its own cash-flow
statement for the same 12-month period; balance measures from the balance
sheet at a balance date. Where several filings report a period, the latest
filing wins as a whole row, so one period's inputs are never mixed across
filings.

Every step is an aggregate keyed by company and period, or a window
partitioned by company over the already-aggregated periods, so the work per
task is bounded by one company's number of periods rather than its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import amount, half_away, scaled_ratio
from ledgerflow.functions.text import BALANCE, CASH_FLOWS, INCOME, statement_kind
from ledgerflow.operators.facts import PPE_PREFIX, latest_value_per_period, with_statement
from ledgerflow.operators.scaling import with_kinds

INCOME_HISTORY_METRICS = ["revenue", "net_income", "income_before_income_taxes",
                          "operating_income", "gross_margin", "research_and_development",
                          "sales_and_marketing"]

INCOME_FLOW_METRICS = ["revenue", "operating_income", "net_income",
                       "income_before_income_taxes", "provision_for_income_taxes"]
CASH_FLOW_METRICS = ["depreciation_amortization_and_other",
                     "additions_to_property_and_equipment"]

BALANCE_ITEMS = ["total_current_assets", "total_current_liabilities",
                 "total_cash_cash_equivalents_and_short_term_investments",
                 "current_portion_of_long_term_debt"]


def _pick(metric_filter: Column, value: str = "value") -> Column:
    return F.max(F.when(metric_filter, F.col(value)))


def latest_row(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per key, the payload of the latest filing (filing_date, filing_number)."""
    order = F.struct("filing_date", "filing_number")
    picked = F.max_by(F.struct(*payload), order)
    return df.groupBy(*keys).agg(picked.alias("p")).select(*keys, "p.*")


def income_history(facts: DataFrame) -> DataFrame:
    """One row per company and fiscal period end, from the latest complete filing."""
    rows = (with_statement(facts)
            .where((F.col("statement") == INCOME) & F.col("date").isNotNull()
                   & (F.col("duration_months").isNull() | (F.col("duration_months") == 12)))
            .where(F.col("metric").isin(INCOME_HISTORY_METRICS)))
    per_filing = (rows.groupBy("cik", "filing_number", "filing_date", "date")
                  .agg(*[_pick(F.col("metric") == m).alias(m) for m in INCOME_HISTORY_METRICS]))
    complete = per_filing.where(F.greatest(*[F.col(m).isNull() for m in INCOME_HISTORY_METRICS])
                                == F.lit(False))
    latest = latest_row(complete, ["cik", "date"], INCOME_HISTORY_METRICS + ["filing_number"])
    return latest.select("cik", "date", *[F.col(m).cast("long").alias(m)
                                          for m in INCOME_HISTORY_METRICS], "filing_number")


def income_cash_flow_periods(facts: DataFrame) -> DataFrame:
    """Each filing's income-statement periods joined to its cash-flow periods.

    Both statements of a filing are grouped in one aggregate keyed by
    (filing, date, duration); a period is kept when both statements have a
    column for it. No self-join of the fact table is needed.
    """
    rows = (with_statement(facts)
            .where(F.col("statement").isin(INCOME, CASH_FLOWS) & F.col("date").isNotNull()))
    is_income = F.col("statement") == INCOME
    is_cash = F.col("statement") == CASH_FLOWS
    grouped = (rows.groupBy("filing_number", "date", "duration_months")
               .agg(F.max("cik").alias("cik"), F.max("filing_date").alias("filing_date"),
                    F.max(is_income).alias("has_income"), F.max(is_cash).alias("has_cash"),
                    *[_pick(is_income & (F.col("metric") == m)).alias(m)
                      for m in INCOME_FLOW_METRICS],
                    *[_pick(is_cash & (F.col("metric") == m)).alias(m)
                      for m in CASH_FLOW_METRICS]))
    return (grouped.where(F.col("has_income") & F.col("has_cash"))
            .select("filing_number", "cik", "filing_date", "date", "duration_months",
                    *INCOME_FLOW_METRICS, *CASH_FLOW_METRICS))


def flow_rows(facts: DataFrame) -> DataFrame:
    """Annual flow row per (company, date): latest filing with the key inputs."""
    inputs = facts.where(F.col("metric").isin(INCOME_FLOW_METRICS + CASH_FLOW_METRICS))
    periods = income_cash_flow_periods(inputs).where(
        (F.col("duration_months") == 12) & F.col("revenue").isNotNull()
        & F.col("operating_income").isNotNull()
        & F.col("depreciation_amortization_and_other").isNotNull())
    return latest_row(periods, ["cik", "date"],
                      INCOME_FLOW_METRICS + CASH_FLOW_METRICS + ["filing_number", "filing_date"])


def balance_rows(facts: DataFrame) -> DataFrame:
    """Balance row per (company, date) from the latest filing with that date.

    Adds the previous balance date's items (next earlier date of the company,
    across gaps). The window runs over one row per company and date.
    """
    rows = with_statement(facts).where((F.col("statement") == BALANCE)
                                       & F.col("date").isNotNull())
    per_filing = (rows.groupBy("cik", "filing_number", "filing_date", "date")
                  .agg(*[_pick(F.col("metric") == m).alias(m) for m in BALANCE_ITEMS],
                       _pick(F.col("metric").startswith(PPE_PREFIX)).alias("ppe")))
    latest = latest_row(per_filing, ["cik", "date"], BALANCE_ITEMS + ["ppe", "filing_number"])
    by_date = Window.partitionBy("cik").orderBy("date")
    working = F.col("total_current_assets") - F.col("total_current_liabilities")
    non_cash = ((F.col("total_current_assets")
                 - F.col("total_cash_cash_equivalents_and_short_term_investments"))
                - (F.col("total_current_liabilities") - F.col("current_portion_of_long_term_debt")))
    out = (latest.withColumn("working_capital", amount(working))
           .withColumn("non_cash_working_capital", amount(non_cash))
           .withColumn("previous_date", F.lag("date").over(by_date)))
    for item in BALANCE_ITEMS + ["working_capital", "non_cash_working_capital"]:
        out = out.withColumn(f"previous_{item}", F.lag(item).over(by_date))
    return out


def previous_period_values(facts: DataFrame) -> DataFrame:
    """Working-capital items next to their values at the previous balance date."""
    rows = balance_rows(facts)
    items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"),
                               F.col(f"previous_{m}").alias("previous_value"))
                      for m in BALANCE_ITEMS])
    return (rows.select("cik", "date", "previous_date", F.inline(items))
            .select("cik", "date", "metric", "value", "previous_date", "previous_value"))


def working_capital(facts: DataFrame) -> DataFrame:
    return balance_rows(facts).select("cik", "date", "total_current_assets",
                                      "total_current_liabilities", "working_capital")


def change_in_working_capital(facts: DataFrame) -> DataFrame:
    return balance_rows(facts).select(
        "cik", "date", "working_capital", "previous_date",
        amount(F.col("working_capital") - F.col("previous_working_capital"))
        .alias("change_in_working_capital"))


def non_cash_working_capital(facts: DataFrame) -> DataFrame:
    return balance_rows(facts).select("cik", "date", "non_cash_working_capital")


def change_in_non_cash_working_capital(facts: DataFrame) -> DataFrame:
    return balance_rows(facts).select(
        "cik", "date", "non_cash_working_capital", "previous_date",
        amount(F.col("non_cash_working_capital") - F.col("previous_non_cash_working_capital"))
        .alias("change_in_non_cash_working_capital"))


def effective_tax_rate_col() -> Column:
    """Tax rate in percent with two decimals, rounded after scaling."""
    return (scaled_ratio(F.col("provision_for_income_taxes"),
                         F.col("income_before_income_taxes"), 10000.0) / F.lit(100.0))


def ebitda_col() -> Column:
    return amount(F.col("operating_income") + F.col("depreciation_amortization_and_other"))


def ebitda_margin_col() -> Column:
    """EBITDA margin in whole percent (rounded before scaling, as reported)."""
    ebitda = (F.col("operating_income").cast("double")
              + F.col("depreciation_amortization_and_other").cast("double"))
    revenue = F.col("revenue").cast("double")
    return F.when(revenue.isNotNull() & (revenue != F.lit(0.0)),
                  half_away(F.lit(100.0) * ebitda / revenue).cast("double"))


def capital_expenditure_col() -> Column:
    return amount(-F.col("additions_to_property_and_equipment"))


def effective_tax_rate(facts: DataFrame) -> DataFrame:
    return flow_rows(facts).select("cik", "date", "provision_for_income_taxes",
                                   "income_before_income_taxes",
                                   effective_tax_rate_col().alias("annual_effective_tax_rate"))


def ebitda(facts: DataFrame) -> DataFrame:
    return flow_rows(facts).select("cik", "date", "operating_income",
                                   "depreciation_amortization_and_other",
                                   ebitda_col().alias("ebitda"))


def ebitda_margin(facts: DataFrame) -> DataFrame:
    return flow_rows(facts).select("cik", "date", "revenue",
                                   ebitda_margin_col().alias("ebitda_margin"))


def capital_expenditure(facts: DataFrame) -> DataFrame:
    return flow_rows(facts).select("cik", "date",
                                   capital_expenditure_col().alias("capital_expenditure"))


KPI_COLUMNS = ["cik", "date", "operating_income", "revenue", "property_and_equipment_net",
               "depreciation_amortization_and_other", "annual_effective_tax_rate", "ebitda",
               "ebitda_margin", "capital_expenditure", "working_capital",
               "change_in_working_capital", "non_cash_working_capital",
               "change_in_non_cash_working_capital"]


def financial_kpis(facts: DataFrame, ordered: bool = True) -> DataFrame:
    """Annual EBITDA, margin, tax rate, capex and working-capital measures.

    Flow rows are left-joined to the balance row of the same company and
    date. Balance "previous" values are taken before the join, over all
    balance dates, so the oldest flow year still sees an older balance.
    Both sides are one row per company and date; the join shuffles on that
    key.
    """
    flows = flow_rows(facts)
    balances = balance_rows(facts).select(
        "cik", "date", F.col("date").alias("balance_date"), F.col("ppe"),
        "working_capital", "non_cash_working_capital",
        amount(F.col("working_capital") - F.col("previous_working_capital"))
        .alias("change_in_working_capital"),
        amount(F.col("non_cash_working_capital") - F.col("previous_non_cash_working_capital"))
        .alias("change_in_non_cash_working_capital"))
    joined = flows.join(balances, ["cik", "date"], "left")
    out = joined.select(
        "cik", "date", "operating_income", "revenue",
        F.col("ppe").alias("property_and_equipment_net"),
        "depreciation_amortization_and_other",
        effective_tax_rate_col().alias("annual_effective_tax_rate"),
        ebitda_col().alias("ebitda"),
        ebitda_margin_col().alias("ebitda_margin"),
        capital_expenditure_col().alias("capital_expenditure"),
        "working_capital", "change_in_working_capital", "non_cash_working_capital",
        "change_in_non_cash_working_capital", "balance_date")
    if ordered:
        out = out.orderBy(F.col("cik").asc(), F.col("balance_date").desc_nulls_last(),
                          F.col("date").desc())
    return out.select(*KPI_COLUMNS)


def discrete_quarters(facts: DataFrame) -> DataFrame:
    """Fourth-quarter figures: annual value minus the nine-month value.

    The nine-month period ends three calendar months before the fiscal year
    end. Both sides come from the restatement-resolved values, and the join
    is an equi-join on the computed nine-month end date.
    """
    latest = latest_value_per_period(facts).where(
        (F.col("statement") == INCOME)
        & F.col("metric").isin("revenue", "operating_income", "net_income"))
    annual = latest.where(F.col("duration_months") == 12).select(
        "cik", "metric", "date", F.col("value").alias("annual_value"),
        F.last_day(F.add_months("date", -3)).alias("nine_month_end"))
    nine = latest.where(F.col("duration_months") == 9).select(
        "cik", "metric", F.col("date").alias("nine_month_end"),
        F.col("value").alias("nine_month_value"))
    return (annual.join(nine, ["cik", "metric", "nine_month_end"], "inner")
            .select("cik", "metric", "date", "annual_value", "nine_month_value",
                    amount(F.col("annual_value") - F.col("nine_month_value")).alias("q4_value")))


def quarterly_history(facts: DataFrame) -> DataFrame:
    """One discrete three-month value per company, income metric and quarter end.

    A reported three-month value is used as is. Otherwise the quarter is the
    difference of two cumulative values of the same fiscal year: a 6-, 9- or
    12-month value minus the value three months shorter that ends three
    calendar months earlier (so the fourth quarter is annual minus nine
    months). The derivation is one equi-join on (company, metric, earlier
    end, shorter duration); the choice between candidates is one aggregate
    keyed by quarter, preferring a reported value, then the derivation from
    the shortest cumulative period. Per-share and share-count lines are not
    additive and keep only their reported quarters. Amounts are signed, so a
    line that turns from income to expense is subtracted rightly.
    """
    signed = facts.withColumn("value", F.col("signed_value"))
    latest = latest_value_per_period(signed).where(F.col("statement") == INCOME)
    reported = latest.where(F.col("duration_months") == 3).select(
        "cik", "metric", "date", F.col("value").alias("quarter_value"),
        F.lit(0).alias("priority"))
    income = facts.where(statement_kind(F.col("short_name")) == INCOME)
    not_additive = with_kinds(income).where((F.col("kind") != "money") | F.col("metric").rlike("^(basic|diluted)")).select("cik", "metric").distinct()
    cumulative = latest.where(F.col("duration_months").isin(6, 9, 12)).join(
        not_additive, ["cik", "metric"], "left_anti").select(
        "cik", "metric", "date", "value", "duration_months",
        F.last_day(F.add_months("date", -3)).alias("prior_end"),
        (F.col("duration_months") - 3).alias("prior_months"))
    prior = latest.where(F.col("duration_months").isin(3, 6, 9)).select(
        "cik", "metric", F.col("date").alias("prior_end"),
        F.col("duration_months").alias("prior_months"), F.col("value").alias("prior_value"))
    derived = (cumulative.join(prior, ["cik", "metric", "prior_end", "prior_months"], "inner")
               .select("cik", "metric", "date",
                       amount(F.col("value") - F.col("prior_value")).alias("quarter_value"),
                       F.col("duration_months").alias("priority")))
    source = F.when(F.col("priority") == 0, F.lit("reported")).otherwise(F.lit("derived"))
    return (reported.unionByName(derived).groupBy("cik", "metric", "date")
            .agg(F.min_by("quarter_value", "priority").alias("quarter_value"),
                 F.min("priority").alias("priority"))
            .select("cik", "metric", "date", "quarter_value", source.alias("source")))


def revenue_growth(history: DataFrame) -> DataFrame:
    """Year-over-year revenue growth from an income history."""
    by_date = Window.partitionBy("cik").orderBy("date")
    rows = history.select("cik", "date", "revenue",
                          F.lag("date").over(by_date).alias("previous_date"),
                          F.lag("revenue").over(by_date).alias("previous_revenue"))
    growth = scaled_ratio(F.col("revenue") - F.col("previous_revenue"),
                          F.col("previous_revenue"), 10000.0) / F.lit(100.0)
    return rows.withColumn("growth_pct", growth)


def kpi_screen(margins: DataFrame, top_n: int = 20) -> DataFrame:
    """Top companies by EBITDA margin per fiscal year.

    ``row_number() <= N`` lets Spark apply the limit per group on both sides
    of the shuffle, so a year with many companies still moves only N rows per
    map task.
    """
    rows = (margins.where(F.col("ebitda_margin").isNotNull())
            .withColumn("year", F.year("date").cast("int")))
    per_year = (rows.groupBy("cik", "year")
                .agg(F.max_by(F.struct("date", "ebitda_margin", "revenue"), F.col("date"))
                     .alias("p"))
                .select("cik", "year", "p.*"))
    ranking = Window.partitionBy("year").orderBy(F.col("ebitda_margin").desc(),
                                                 F.col("revenue").desc(), F.col("cik").asc())
    ranked = per_year.withColumn("rank", F.row_number().over(ranking))
    return (ranked.where(F.col("rank") <= top_n)
            .select("year", F.col("rank").cast("int").alias("rank"), "cik", "date",
                    "ebitda_margin", "revenue"))


def peer_kpi_percentiles(kpis: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of EBITDA margin and tax rate per fiscal year."""
    measures = F.array(
        F.struct(F.lit("ebitda_margin").alias("measure"),
                 F.col("ebitda_margin").alias("v")),
        F.struct(F.lit("annual_effective_tax_rate").alias("measure"),
                 F.col("annual_effective_tax_rate").alias("v")))
    long_rows = (kpis.select(F.year("date").cast("int").alias("year"), F.inline(measures))
                 .where(F.col("v").isNotNull()))
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    return (long_rows.groupBy("year", "measure")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("year", "measure", "n", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


def revenue_trend_forecast(history: DataFrame) -> DataFrame:
    """Least-squares revenue trend per company and next-year forecast."""
    x = F.year("date").cast("double")
    y = F.col("revenue").cast("double")
    fitted = (history.groupBy("cik")
              .agg(F.count(F.lit(1)).cast("int").alias("n_points"),
                   F.regr_slope(y, x).alias("slope"),
                   F.regr_intercept(y, x).alias("intercept"),
                   F.min(F.year("date")).alias("min_year"),
                   F.max(F.year("date")).alias("max_year")))
    kept = fitted.where((F.col("n_points") >= 3) & (F.col("min_year") < F.col("max_year")))
    return kept.select(
        "cik", "n_points", "slope", "intercept",
        (F.col("max_year") + 1).cast("int").alias("forecast_year"),
        (F.col("intercept") + F.col("slope") * (F.col("max_year") + 1).cast("double"))
        .alias("forecast"))
