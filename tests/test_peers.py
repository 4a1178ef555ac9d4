"""Comparable companies against all pairs, on made-up shares."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from ledgerflow.operators import peers
from ledgerflow.operators.facts import PPE_PREFIX

SHARES = "cik long, statement string, date date, duration_months int, metric string, share double"
YEARS = [dt.date(2020, 6, 30), dt.date(2021, 6, 30)]


@pytest.mark.parametrize("block", [peers.BLOCK, 7], ids=["one block", "many blocks"])
def test_nearest_companies_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(peers, "BLOCK", block)
    rng = random.Random(9)
    rows, profiles = [], {}
    for cik in range(40):
        year = rng.choice(YEARS)
        profile = {("INCOME STATEMENTS", "revenue"): 1.0}
        for line in ("tax", "cost", f"own line of {cik}"):
            if rng.random() < 0.7:
                profile["INCOME STATEMENTS", line] = rng.choice([-0.5, 0.25, 0.5])
        profile["BALANCE SHEETS", PPE_PREFIX] = rng.choice([0.25, 0.75])
        for (statement, metric), share in profile.items():
            on_balance = statement == "BALANCE SHEETS"
            rows.append((cik, statement, year, None if on_balance else 12, metric + "_of_5" * on_balance, share))
        # none of these counts: a later name of the same line, a quarter, an earlier year, a missing share
        rows += [(cik, "BALANCE SHEETS", year, None, PPE_PREFIX + "_of_6", 9.0), (cik, "INCOME STATEMENTS", year, 3, "tax", 9.0),
                 (cik, "INCOME STATEMENTS", dt.date(2019, 6, 30), 12, "revenue", 9.0), (cik, "CASH FLOWS STATEMENTS", year, 12, "x", None)]
        profiles[cik] = (year, profile)
    rows.append((99, "INCOME STATEMENTS", YEARS[1], 3, "revenue", 1.0))
    got = defaultdict(list)
    for r in peers.comparable_companies(spark.createDataFrame(rows, SHARES), 5).orderBy("cik", "rank").collect():
        got[r.cik].append((r.peer_cik, r["rank"], r.date, r.peer_date, round(r.distance, 9)))
    for cik, (year, own) in profiles.items():
        near = sorted((round(math.dist(*zip(*((own.get(x, 0), other.get(x, 0)) for x in own | other))), 9), peer)
                      for peer, (_, other) in profiles.items() if peer != cik)[:5]
        assert got.pop(cik) == [(p, i + 1, year, profiles[p][0], d) for i, (d, p) in enumerate(near)]
    assert not got


def test_few_companies_have_few_peers(spark):
    none = spark.createDataFrame([], SHARES)
    assert peers.comparable_companies(none).isEmpty()
    one = spark.createDataFrame([(1, "INCOME STATEMENTS", YEARS[0], 12, "revenue", 1.0)], SHARES)
    assert peers.comparable_companies(one).isEmpty()


def test_tasks_of_the_comparison_do_not_grow_with_the_companies(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK", 8)
    monkeypatch.setattr(peers, "AT_ONCE", 3)
    dealt, plain = [], peers.dealt

    def counted(rows, n_rows, *keys):
        dealt.append((keys, n_rows >= rows.count()))
        return plain(rows, n_rows, *keys)

    monkeypatch.setattr(peers, "dealt", counted)
    rows = [(cik, "INCOME STATEMENTS", YEARS[0], 12, line, share) for cik in range(30)
            for line, share in (("revenue", 1.0), ("tax", cik / 4))]
    got = {(r.cik, r.peer_cik): r.distance for r in peers.comparable_companies(spark.createDataFrame(rows, SHARES), 2).collect()}
    assert dealt == [(("cik",), True), (("low", "high"), True), (("cik",), True)]
    near = {c: sorted((p for p in range(30) if p != c), key=lambda p: (abs(p - c), p))[:2] for c in range(30)}
    assert got == {(c, p): abs(p - c) / 4 for c, peers_of in near.items() for p in peers_of}
