"""Consistency checks on normalized statements.

Each check pivots the few metrics it needs per statement column with
conditional aggregates (one pass, one shuffle keyed by table and column) and
reports the columns where an accounting identity fails.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import amount
from ledgerflow.functions.text import BALANCE, CASH_FLOWS, INCOME
from ledgerflow.operators.facts import with_statement

# Income-statement identities: rule name, left side, right side as (sign, metric).
INCOME_RULES = [
    ("gross_margin", "gross_margin", [(1, "revenue"), (-1, "cost_of_revenue")]),
    ("pretax", "income_before_income_taxes", [(1, "operating_income"),
                                              (1, "other_income_expense_net")]),
    ("net", "net_income", [(1, "income_before_income_taxes"),
                           (-1, "provision_for_income_taxes")]),
]

BALANCE_RULES = [("assets", "total_assets", [(1, "total_liabilities_and_stockholders_equity")])]


def _column_values(facts: DataFrame, statement: str, metrics: list[str], value: str) -> DataFrame:
    rows = with_statement(facts).where((F.col("statement") == statement)
                                       & F.col("metric").isin(metrics))
    return (rows.groupBy("table_name", "col_pos")
            .agg(F.max("cik").alias("cik"), F.max("date").alias("date"),
                 *[F.max(F.when(F.col("metric") == m, F.col(value))).alias(m) for m in metrics]))


def balance_sheet_check(facts: DataFrame) -> DataFrame:
    """Balance columns where total assets differ from liabilities plus equity."""
    metrics = ["total_assets", "total_liabilities_and_stockholders_equity"]
    cols = _column_values(facts, BALANCE, metrics, "value")
    return (cols.where(F.col("total_assets").isNotNull()
                       & F.col("total_liabilities_and_stockholders_equity").isNotNull()
                       & (F.col("total_assets") != F.col("total_liabilities_and_stockholders_equity")))
            .select("table_name", "col_pos", "cik", "date", *metrics,
                    amount(F.col("total_assets") - F.col("total_liabilities_and_stockholders_equity"))
                    .alias("difference")))


def income_statement_check(facts: DataFrame) -> DataFrame:
    """Income-statement columns whose subtotals do not add up (signed values)."""
    metrics = sorted({m for _, lhs, rhs in INCOME_RULES for m in [lhs] + [x for _, x in rhs]})
    cols = _column_values(facts, INCOME, metrics, "signed_value")
    checks = []
    for rule, lhs, rhs in INCOME_RULES:
        expected = None
        for sign, metric in rhs:
            term = F.col(metric) if sign > 0 else -F.col(metric)
            expected = term if expected is None else expected + term
        inputs_present = F.lit(True)
        for metric in [lhs] + [m for _, m in rhs]:
            inputs_present = inputs_present & F.col(metric).isNotNull()
        checks.append(F.when(inputs_present & (F.col(lhs) != expected),
                             F.struct(F.lit(rule).alias("rule"),
                                      amount(expected).alias("expected"),
                                      amount(F.col(lhs)).alias("actual"))))
    failed = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return (cols.select("table_name", "col_pos", "cik", "date", F.explode(failed).alias("c"))
            .select("table_name", "col_pos", "c.rule", "cik", "date", "c.expected", "c.actual"))


def cross_statement_check(facts: DataFrame) -> DataFrame:
    """Periods where a filing's income and cash-flow net income differ."""
    rows = (with_statement(facts)
            .where(F.col("statement").isin(INCOME, CASH_FLOWS) & F.col("date").isNotNull()
                   & (F.col("metric") == "net_income")))
    grouped = (rows.groupBy("filing_number", "date", "duration_months")
               .agg(F.max("cik").alias("cik"),
                    F.max(F.when(F.col("statement") == INCOME, F.col("signed_value")))
                    .alias("income_net_income"),
                    F.max(F.when(F.col("statement") == CASH_FLOWS, F.col("signed_value")))
                    .alias("cash_flow_net_income")))
    return (grouped.where(F.col("income_net_income").isNotNull()
                          & F.col("cash_flow_net_income").isNotNull()
                          & (F.col("income_net_income") != F.col("cash_flow_net_income")))
            .select("filing_number", "cik", "date", "duration_months", "income_net_income",
                    "cash_flow_net_income"))


def _named(rules: list) -> list[str]:
    return sorted({m for _, total, parts in rules for m in [total] + [x for _, x in parts]})


def _breaks(rules: list, value: Callable[[str], Column]) -> Column:
    """Whether any rule fails; a rule with a missing amount does not."""
    broken = [value(total) != reduce(add, [value(m) * sign for sign, m in parts]) for _, total, parts in rules]
    return reduce(or_, [F.coalesce(b, F.lit(False)) for b in broken])


def misprint_corrections(facts: DataFrame) -> DataFrame:
    """Amounts that make a statement column fail its checks, and what other filings give instead.

    An amount of another filing for the same line and period is a correction
    if the column passes all its checks once that amount alone is replaced.
    """
    rules = {INCOME: INCOME_RULES, BALANCE: BALANCE_RULES}
    is_named = reduce(or_, [(F.col("statement") == s) & F.col("metric").isin(_named(r)) for s, r in rules.items()])
    rows = with_statement(facts).where(F.col("date").isNotNull() & F.col("signed_value").isNotNull() & is_named)
    metrics = [m for r in rules.values() for m in _named(r)]
    period = ["cik", "statement", "date", "months"]
    rows = rows.withColumn("months", F.coalesce("duration_months", F.lit(-1)))

    def breaks(value: Callable[[str], Column]) -> Column:
        # a column holds the metrics of its own statement only, so the other rules have no amounts
        return reduce(or_, [_breaks(r, value) for r in rules.values()])

    columns = (rows.groupBy("table_name", "col_pos", *period, "filing_number")
               .agg(*[F.max(F.when(F.col("metric") == m, F.col("signed_value"))).alias(m) for m in metrics])
               .where(breaks(F.col)))
    tried = (columns.withColumn("t", F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("printed"))
                                                         for m in metrics])))
             .select("*", "t.metric", "t.printed").where(F.col("printed").isNotNull()))
    others = rows.select(*period, "metric", F.col("signed_value").alias("corrected"), F.col("filing_number").alias("other"))
    replaced = lambda m: F.when(F.col("metric") == m, F.col("corrected")).otherwise(F.col(m))
    return (tried.join(others, [*period, "metric"])
            .where((F.col("other") != F.col("filing_number")) & ~breaks(replaced))
            .groupBy("table_name", "col_pos", "metric", "corrected", "printed", "cik", "date")
            .agg(F.count_distinct("other").alias("n_filings")))
