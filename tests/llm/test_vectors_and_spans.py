"""Vector codes, hard negatives and personal data against plain versions, on made-up tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import compression, hard_negatives, personal_data
from ledgerflow.llm.vectors import whole_components

WIDTH = 8
SCHEMA = "vec_id long, embedding array<float>, label int, size int, cluster string, _label string, high string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors around a few centres, with ties, repeated vectors and odd ones."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, WIDTH)) / 3
    rows = [(i, (centres[i % 6] + rng.normal(size=WIDTH) / 12).tolist(), None if i % 23 == 0 else int(i % 4))
            for i in range(500)]
    rows += [(500 + i, rows[7][1], i % 4) for i in range(40)]
    rows += [(600, None, 1), (601, [None] * WIDTH, 1), (602, [math.nan] * WIDTH, 2), (603, [math.inf] * WIDTH, 2),
             (604, [0.0] * WIDTH, 3), (700, [0.0] * WIDTH, 3)]
    return spark.createDataFrame([(*r, 1, "x", "y", "z") for r in rows], SCHEMA).repartition(5).cache()


def _whole(vectors, scale):
    """Plain version of the rows that take part: id -> (label, whole numbers)."""
    return {r.vec_id: (r.label, [math.floor(scale * x) for x in r.embedding]) for r in vectors.orderBy("vec_id").collect()
            if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}


def test_codes_equal_plain_lloyd_rounds(vectors):
    rows = _whole(vectors, 1024)
    parts = {i: [v[p * 2:p * 2 + 2] for p in range(4)] for i, (_, v) in rows.items()}
    books = [[parts[i][p] for i in sorted(parts)[:16]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(4):
        for p in range(4):
            taken = defaultdict(list)
            for own in parts.values():
                taken[nearest(own[p], books[p])[1]].append(own[p])
            for e, own in taken.items():
                books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    coded, found = compression.compress_vectors(vectors, size=16)
    assert found.tolist() == books
    assert coded.columns == ["vec_id", "label", "size", "cluster", "_label", "high", "code", "error"]
    got = {r.vec_id: (r.code, r.error) for r in coded.collect()}
    want = {i: [nearest(own[p], books[p]) for p in range(4)] for i, own in parts.items()}
    assert got == {i: ([e for _, e in w], sum(d for d, _ in w)) for i, w in want.items()}


def test_only_moved_entries_are_compared_for_fixed_ones():
    rng = np.random.default_rng(5)
    rows, book = rng.integers(-4, 4, (400, 2)), rng.integers(-4, 4, (12, 2))
    entries, distances = compression.nearest(rows, book, np.ones(12, bool))
    changed = book.copy()
    changed[[1, 5, 9]] = rng.integers(-4, 4, (3, 2))
    again = compression.nearest(rows, changed, (changed != book).any(1), entries, distances)
    whole = compression.nearest(rows, changed, np.ones(12, bool))
    assert (again[0] == whole[0]).all() and (again[1] == whole[1]).all()


def test_no_vectors_give_no_codes(vectors):
    coded, books = compression.compress_vectors(vectors.limit(0))
    assert coded.count() == 0 and books.size == 0


def _hard_negatives(rows, anchors):
    out = set()
    for a in anchors:
        label, own = rows[a]
        score = {i: sum(x * y for x, y in zip(own, v)) for i, (_, v) in rows.items()}
        order = sorted((i for i in rows if i != a), key=lambda i: (-score[i], i))
        for positive in [i for i in order if rows[i][0] == label][:5]:
            near = [i for i in order if rows[i][0] != label
                    and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            out |= {(a, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(near[:5], 1)}
    return out


@pytest.mark.parametrize("searches", [50_000, 7])
def test_hard_negatives_equal_all_pairs(vectors, monkeypatch, searches):
    monkeypatch.setattr(hard_negatives, "SEARCHES_AT_ONCE", searches)
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    rows = {i: r for i, r in _whole(vectors, 256).items() if r[0] is not None}
    table = vectors.withColumn("whole", whole_components(F.col("embedding"), 256)).withColumn(
        "is_anchor", F.col("vec_id") % 20 == 0)
    found = hard_negatives.mine_hard_negatives(table)
    got = [tuple(r) for r in found.collect()]
    assert set(got) == _hard_negatives(rows, [i for i in rows if i % 20 == 0]) and len(got) == len(set(got)) > 50
    if searches == 7:
        assert hard_negatives.mine_hard_negatives(table.limit(0)).count() == 0


# Made-up addresses and numbers, some of them broken on purpose.
PIECES = ["ann.b@mail.example.com", "a@b@c.example.org", "@x.com", "a@b", "a@b.c@d.e", "x@y..z", "10.0.0.255", "1.2.3",
          "1.2.3.4.5.6.7.8", "300.1.1.1", "007.01.1.0", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111",
          "4111111111111111 4111111111111111", "5 5 5 5", "+1 (743) 555-3824", "+49 30 12", "++1 234 567 890-", "+1((((",
          "+1 234 567 890 123 456 7", "12345", "word", "é", "\n", " ", "", ".", "-", "+", "1", "@", "0" * 5000 + ".1.1.1"]
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _holds(kind, item):
    digits = re.sub("[^0-9]", "", item)
    if kind == "ip":
        return all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in item.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(
            int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(3)
    texts = [None, "", *PIECES] + ["".join(rng.choice(PIECES) + rng.choice(["", " ", "x"]) for _ in range(rng.randrange(12)))
                                   for _ in range(600)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    found = personal_data.find_personal_data(docs)
    assert found.columns == ["doc_id", "text", "kind", "personal"]
    for r in found.collect():
        text = r.text or ""
        want = [(kind, m.start(), m.end()) for kind, pattern in BASE.items() for m in re.finditer(pattern, text)
                if _holds(kind, m.group())]
        assert [tuple(s) for s in r.personal if s.kind in BASE] == want, text
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_cues_lead_to_accounts_and_logins():
    automaton = personal_data.build_automaton()

    def more(text):
        return [(kind, text[a:b]) for kind, a, b in personal_data.personal_spans(text, automaton)
                if kind in ("account", "login")]

    # made-up accounts; the first is the usual example of a valid number
    assert more("IBAN: DE89 3704 0044 0532 0130 00 AND MORE") == [("account", "DE89 3704 0044 0532 0130 00")]
    assert more("IBAN DE89 3704 0044 0532 0130 01") == []
    assert more("the Account number 1234567-89, ssn 123-45-6789") == [
        ("account", "1234567-89"), ("account", "123-45-6789")]
    assert more("accounting for 12345678 things, no account") == []
    assert more("see https://ann:pw1@host.example/x and https://host.example/a@b") == [("login", "ann:pw1@host.example")]
