"""Hand-worked results of the questions asked of stored statements and pages."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerflow.operators import analytics, questions, segments
from ledgerflow.sources import tables as S

from .test_parsers import INDEX, _pages

FILED = dt.date(2021, 8, 1)
FY21, FY20 = dt.date(2021, 6, 30), dt.date(2020, 6, 30)
HEADS = ["12 Months Ended Jun. 30, 2021", "12 Months Ended Jun. 30, 2020"]


def page(title, lines):
    """A report page made up for the tests."""
    row = lambda tag, cells: "<tr>" + "".join(f"<{tag}>{c}</{tag}>" for c in cells) + "</tr>"
    return "<table>" + row("th", [title, *HEADS]) + "".join(row("td", line) for line in lines) + "</table>"


def cells_of(spark, name, short, title, lines, filing=1, filed=FILED):
    rows = [(name, 7, filing, "10-K", filed, short, r, c, [([title] + HEADS)[c]], text)
            for r, line in enumerate(lines) for c, text in enumerate(line)]
    return spark.createDataFrame(rows, S.REPORT_CELLS)


INCOME = [("Revenue", "$ 200", "$ 100"), ("Other expense", "(20)", "(5)"), ("Earnings per share:", None, None),
          ("Basic", "1.5", "1.2"), ("Weighted average shares outstanding:", None, None), ("Basic", "30", "40")]


def test_segments_come_from_the_latest_filing_of_a_year(spark):
    old = page("SEGMENTS<br>$ in Millions", [("Revenue", "9", "9"), ("Toys [Member]", "", ""), ("Revenue", "1", "5")])
    new = page("SEGMENTS - USD ($)<br>$ in thousands", [
        ("Revenue", "80", ""), ("Cloud Services [Member]", "", ""), ("Revenue:", "100", ""), ("Operating income", "7", ""),
        ("ELIMINATIONS [Member]", "", ""), ("REVENUE", "(20)", "")])
    fetched = dt.datetime(2022, 1, 1)
    pages = spark.createDataFrame([
        ("old", 7, 1, dt.date(2021, 8, 1), old, fetched), ("new", 7, 2, dt.date(2022, 8, 1), new, fetched),
        ("new", 7, 2, dt.date(2022, 8, 1), old, fetched + dt.timedelta(1)),
        ("none", 7, 3, dt.date(2023, 8, 1), "<p>gone</p>", fetched)], S.SEGMENT_PAGES)
    assert sorted(tuple(r) for r in segments.segment_mix(pages).collect()) == [
        (7, FY20, "TOYS", 1, D(5_000_000), 100.0),
        (7, FY21, "CLOUD SERVICES", 2, D(100_000), 125.0), (7, FY21, "ELIMINATIONS", 2, D(-20_000), -25.0)]


def test_bound_values_are_only_data(spark, small_root):
    everything = questions.metric_lookup(spark, small_root, ["revenue"])
    assert not everything.isEmpty()
    assert questions.metric_lookup(spark, small_root, ["revenue", "revenue"]).count() == everything.count()
    for name in ("revenue') OR 1=1 --", "rev%", "", ":metric_0"):
        assert questions.metric_lookup(spark, small_root, [name]).isEmpty()
    assert questions.metric_lookup(spark, small_root, []).isEmpty()
    day, cik = everything.where("date is not null").select("date", "cik").first()
    got = questions.metric_lookup(spark, small_root, ["revenue"], [cik], day, day)
    assert got.exceptAll(everything.where((everything.cik == cik) & (everything.date == day))).isEmpty()
    assert got.count() == everything.where((everything.cik == cik) & (everything.date == day)).count()
    assert questions.ask(spark, small_root, "SELECT count(*) AS n FROM run_scope WHERE cik = :cik",
                         {"cik": -1}).first().n == 0


@pytest.fixture
def index(spark):
    url = "https://filings.example.net/cgi-bin/browse-filings?CIK=0001000001&type=10-K&start=0"
    return _pages(spark, [(url, "index", 1000001, INDEX)])


def test_quartiles_of_few_companies_are_exact(spark):
    kpis = spark.createDataFrame([(FY21, float(m), None) for m in (10, 20, 30, 40)],
                                 "date date, ebitda_margin double, annual_effective_tax_rate double")
    assert [tuple(r) for r in analytics.peer_kpi_percentiles(kpis).collect()] == [
        (2021, "ebitda_margin", 4, 10.0, 20.0, 30.0)]
