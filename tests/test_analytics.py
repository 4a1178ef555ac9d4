"""Measures on statement facts built for the test: one company with a
restated year and a missing balance sheet, and a second company that must
not affect the first."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerflow.operators import analytics, facts as fact_ops
from ledgerflow.sources.tables import STATEMENT_FACTS

D = Decimal


def fact(cik, filing, filed, short, col, date, months, metric, value, row=0):
    table = f"T_{short.replace(' ', '_')}_{filing}"
    v = None if value is None else D(value)
    return (table, cik, filing, "10-K", filed, short, row, col, "label", date, months, metric,
            metric, None if v is None else str(v), None if v is None else abs(v), v, "integer")


def company(cik, filing, filed, revenue_2020="1000"):
    y21, y20, y19 = dt.date(2021, 6, 30), dt.date(2020, 6, 30), dt.date(2019, 6, 30)
    rows = []
    income = {"revenue": ["1200", revenue_2020, "900"], "operating_income": ["300", "240", "200"],
              "income_before_income_taxes": ["280", "230", "0"],
              "provision_for_income_taxes": ["56", "50", "0"]}
    cash = {"depreciation_amortization_and_other": ["70", "60", "50"],
            "additions_to_property_and_equipment": ["90", "80", "75"]}
    balance = {"total_current_assets": ["800", "700"], "total_current_liabilities": ["450", "400"],
               "total_cash_cash_equivalents_and_short_term_investments": ["300", "280"],
               "current_portion_of_long_term_debt": ["50", "40"],
               "property_and_equipment_net_of_accumulated_depreciation_of_1_and_2": ["10", "9"]}
    for i, (metric, values) in enumerate(income.items()):
        for col, (date, v) in enumerate(zip((y21, y20, y19), values), start=1):
            rows.append(fact(cik, filing, filed, "INCOME STATEMENTS", col, date, 12, metric, v, i))
    for i, (metric, values) in enumerate(cash.items()):
        for col, (date, v) in enumerate(zip((y21, y20, y19), values), start=1):
            rows.append(fact(cik, filing, filed, "Cash Flows Statements ", col, date, 12, metric, v, i))
    for i, (metric, values) in enumerate(balance.items()):
        for col, (date, v) in enumerate(zip((y21, y20), values), start=1):
            rows.append(fact(cik, filing, filed, "BALANCE SHEETS", col, date, None, metric, v, i))
    return rows


def facts_df(spark):
    rows = company(1, 100, dt.date(2021, 7, 29))
    # An older filing of the same company with a different 2020 revenue: the
    # latest filing must win.
    rows += [r for r in company(1, 90, dt.date(2020, 7, 30), revenue_2020="999")
             if r[9] != dt.date(2021, 6, 30)]
    rows += company(2, 200, dt.date(2021, 8, 1))
    rows += rows[:3]  # exact copies must not change anything
    return spark.createDataFrame(rows, STATEMENT_FACTS)


def test_financial_kpis_worked_example(spark):
    kpis = analytics.financial_kpis(facts_df(spark)).where("cik = 1").collect()
    got = [(r.date, r.annual_effective_tax_rate, r.ebitda, r.ebitda_margin, r.capital_expenditure,
            r.working_capital, r.change_in_working_capital, r.non_cash_working_capital,
            r.change_in_non_cash_working_capital) for r in kpis]
    assert got == [
        (dt.date(2021, 6, 30), 20.0, D("370"), 31.0, D("-90"), D("350"), D("50"), D("100"), D("40")),
        (dt.date(2020, 6, 30), 21.74, D("300"), 30.0, D("-80"), D("300"), None, D("60"), None),
        (dt.date(2019, 6, 30), None, D("250"), 28.0, D("-75"), None, None, None, None)]
    assert kpis[0].revenue == D("1200") and kpis[1].revenue == D("1000")
    assert kpis[0].property_and_equipment_net == D("10")


def test_companies_are_independent(spark):
    all_rows = analytics.financial_kpis(facts_df(spark), ordered=False)
    one = analytics.financial_kpis(facts_df(spark).where("cik = 1"), ordered=False)
    assert all_rows.where("cik = 1").exceptAll(one).count() == 0


def test_restatement_report_and_latest_value(spark):
    df = facts_df(spark)
    restated = fact_ops.restatement_report(df).collect()
    assert [(r.cik, r.metric, r.first_value, r.latest_value, r.n_values) for r in restated] == [
        (1, "revenue", D("999"), D("1000"), 2)]
    latest = fact_ops.latest_value_per_period(df).where(
        "cik = 1 and metric = 'revenue' and date = date'2020-06-30'").first()
    assert (latest.value, latest.filing_number, latest.n_filings) == (D("1000"), 100, 2)


def test_income_history_needs_all_metrics(spark):
    assert analytics.income_history(facts_df(spark)).count() == 0


def test_previous_balance_date(spark):
    rows = analytics.previous_period_values(facts_df(spark)).where(
        "cik = 1 and metric = 'total_current_assets'").orderBy("date").collect()
    assert [(r.date, r.value, r.previous_date, r.previous_value) for r in rows] == [
        (dt.date(2020, 6, 30), D("700"), None, None),
        (dt.date(2021, 6, 30), D("800"), dt.date(2020, 6, 30), D("700"))]


def test_quarterly_history_reports_or_derives_each_quarter(spark):
    inc = "INCOME STATEMENTS"
    q1, q2, q3, fy = (dt.date(2020, 9, 30), dt.date(2020, 12, 31), dt.date(2021, 3, 31),
                      dt.date(2021, 6, 30))
    rows = [
        fact(7, 10, dt.date(2020, 11, 1), inc, 1, q1, 3, "revenue", "100"),
        fact(7, 10, dt.date(2020, 11, 1), inc, 1, q1, 3, "basic", "0.5", 1),
        fact(7, 11, dt.date(2021, 2, 1), inc, 1, q2, 3, "revenue", "120"),
        fact(7, 11, dt.date(2021, 2, 1), inc, 2, q2, 6, "revenue", "220"),
        fact(7, 12, dt.date(2021, 5, 1), inc, 1, q3, 9, "revenue", "350"),
        fact(7, 12, dt.date(2021, 5, 1), inc, 1, q3, 9, "basic", "1.7", 1),
        fact(7, 13, dt.date(2021, 8, 1), inc, 1, fy, 12, "revenue", "500"),
        fact(7, 13, dt.date(2021, 8, 1), inc, 1, fy, 12, "basic", "2.4", 1),
        # A prior year with no nine-month value yields no quarter.
        fact(7, 13, dt.date(2021, 8, 1), inc, 2, dt.date(2020, 6, 30), 12, "revenue", "450"),
    ]
    rows += rows[:2]  # exact copies must not change anything
    got = analytics.quarterly_history(spark.createDataFrame(rows, STATEMENT_FACTS))
    assert sorted((r.metric, r.date, r.quarter_value, r.source) for r in got.collect()) == [
        ("basic", q1, D("0.5"), "reported"),
        ("revenue", q1, D("100"), "reported"),
        ("revenue", q2, D("120"), "reported"),
        ("revenue", q3, D("130"), "derived"),
        ("revenue", fy, D("150"), "derived"),
    ]
