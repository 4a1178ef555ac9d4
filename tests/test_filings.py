"""Scope product: every requested company with every requested form."""

from __future__ import annotations

import pytest

from ledgerflow.operators import filings


@pytest.fixture()
def scope(spark):
    rows = [(1, "10-K"), (1, " 10-q "), (2, "10-k"), (3, None), (None, "8-K"), (2, "10-K")]
    return spark.createDataFrame(rows, "cik bigint, filing_type string")


def _expected():
    return {(c, f) for c in (1, 2, 3) for f in ("10-K", "10-Q", "8-K")}


def test_scope_pairs_from_literal_list(scope):
    got = {(r.cik, r.form) for r in filings.scope_pairs(scope).collect()}
    assert got == _expected()
    assert filings.scope_pairs(scope).count() == len(_expected())


def test_scope_pairs_by_bucketed_join(scope):
    got = [(r.cik, r.form) for r in filings.scope_pairs(scope).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected()


def test_request_url_pads_company_and_escapes_form(spark):
    scope = spark.createDataFrame([(320193, "10-K/A")], "cik bigint, filing_type string")
    (row,) = filings.request_manifest(scope, "https://filings.example.net/").collect()
    assert row.url == ("https://filings.example.net/cgi-bin/browse-filings?action=getcompany"
                       "&CIK=0000320193&type=10-K%2FA&dateb=&owner=exclude&start=0&output=&count=100")


def test_scope_pairs_cross_companies_and_forms(spark):
    from ledgerflow.operators import filings
    for forms in (2, 1500):
        scope = spark.createDataFrame([(i % 3, f" f{i}") for i in range(forms)] + [(7, "F0 ")], "cik long, filing_type string")
        ciks = {i % 3 for i in range(forms)} | {7}
        got = {tuple(r) for r in filings.scope_pairs(scope).collect()}
        assert got == {(c, f"F{i}") for c in ciks for i in range(forms)}
