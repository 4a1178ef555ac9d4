"""The corpus operators against plain versions, on small made-up tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import (bpe, components, language_model, mixing, neighbours, ngram_join, quality,
                            secrets, sharding, toxicity)
from ledgerflow.llm.text import word_count

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard int"


def _prose(rng, n):
    return " ".join(rng.choice(["an", "ber", "col", "dun", "el"]) + rng.choice("xyzuvw") + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, missing and empty texts, and columns with clashing names."""
    rng = random.Random(1)
    texts = [_prose(rng, rng.choice([3, 60, 120, 200])) for _ in range(60)]
    near = [" ".join("changed" if i == k * 9 else w for i, w in enumerate(texts[1].split())) for k in range(5)]
    shared = _prose(rng, 60)
    texts += [None, "", " \n\t ", "one", texts[0], texts[0].upper(), *near,
              _prose(rng, 30) + " " + shared, shared + " " + _prose(rng, 30), "long " * 30_000]
    rows = [(i, t, None, [None, "a", "b"][i % 3], 0, 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix_sources(docs, word_count(F.col("text"))).collect()
    by = defaultdict(list)
    for r in rows:
        assert 0 <= r.copies <= 2
        by[r.source].append(r)
    assert len(rows) == docs.count()
    for group in by.values():
        taken = sum(r.copies * r["size"] for r in group)
        assert abs(taken - group[0].target) <= max(r["size"] for r in group)
    assert math.isclose(sum(g[0].target for g in by.values()), 1.5 * sum(r["size"] for r in rows))


def test_a_new_shard_takes_rows_only_into_itself(docs):
    tree = sharding.even_tree(16)
    rows = sharding.assign_shards(docs, tree).withColumn(
        "grown", sharding.pick_shard(F.col("doc_id"), sharding.with_new_region(tree))).collect()
    slots = defaultdict(list)
    for r in rows:
        assert r.grown in (r.shard, 16)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def _components(ids, linked):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def test_ngram_join_equals_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORDS.findall(text.lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    similar = lambda a, b: bool(sets[a] & sets[b]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    want = _components(sorted(texts), similar)
    rows = ngram_join.link_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), want[i]) for i in texts}


@pytest.mark.parametrize("task_links", [components.TASK_LINKS, 7], ids=["one task", "several tasks"])
def test_components_of_a_long_chain(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (60, 60), (None, 1)], "a long, b long")
    rows = components.connected_components(links).collect()
    got = {r.node: r.component for r in rows}
    assert len(rows) == len(got)
    assert got == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


def test_secrets_are_found_and_cut_out(spark):
    # made-up credentials
    rows = [(1, 'x password: token: abcdefgh, PASSWORD = "s3cret-value" é'), (2, "é AKIA" + "Q" * 16 + " " + "ab12" * 6),
            (3, None), (4, "tokens of secretive passwords"), (None, "api_key=abcdef")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).withColumn(
        "cut", secrets.redacted(F.col("text"), F.col("secrets")))
    got = {r.doc_id: ([(s.kind, s.start, s.end) for s in r.secrets], r.cut) for r in found.collect()}
    assert got[1] == ([("assign", 29, 53)], 'x password: token: abcdefgh, [REDACTED]" é')
    assert got[2] == ([("access", 2, 22), ("hex", 23, 47)], "é [REDACTED] [REDACTED]")
    assert got[3] == ([], None) and got[4][0] == [] and got[None][0] == [("assign", 0, 14)]


def test_base_secrets_equal_plain_patterns(spark):
    # invented values that only look like credentials
    rng = random.Random(8)
    parts = ["password: ", "API_KEY='", "token=", "AKIA", "\u00e9\U0001f600 ", "deadbeef0123456789abcdef", "ABCD1234", "XYZ",
             "\"secret\" = \"", "ghp_" + "a1B2" * 9, "\n", "0" * 30, "hunter2"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(300)]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in found.collect():
        want = [(m.start(), rule.kind, m.end()) for rule in secrets.RULES
                for m in re.finditer(rule.pattern, r.text) if len(m[rule.value]) >= rule.least]
        assert sorted(want) == sorted((s.start, s.kind, s.end) for s in r.secrets)


def test_extra_columns_with_any_name_are_kept(docs):
    names = ["kinds", "class_start", "salt_start", "n", "words", "row", "host", "line", "documents", "count"]
    table = docs.select("doc_id", "text", "source", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    mixed = mixing.mix_sources(table, word_count(F.col("text")))
    for found in (mixed, secrets.find_secrets(table), quality.judge_documents(table)):
        assert {tuple(r) for r in found.select(names).distinct().collect()} == {tuple(range(len(names)))}
        assert found.count() == docs.count()


def test_trigram_queries():
    assert secrets.trigram_query("gh[op]_[A-Z]+") == [frozenset({"gho", "ho_"}), frozenset({"ghp", "hp_"})]
    assert secrets.trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert secrets.trigram_query("(abcd|xyz)?") == []


def test_quality_counts_and_common_lines(spark, docs, texts):
    got = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for i, text in texts.items():
        words = WORDS.findall(text)
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if triples[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(repeated))
    rng, line = random.Random(2), "please read our terms of use " * 12
    rows = [(i, line + "\n" + _prose(rng, 60 if i % 2 else 200), "host") for i in range(60)]
    kept = {r.doc_id: (r.kept, line in r.clean_text) for r in quality.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i: (i % 2 == 0, False) for i in range(60)}


def test_many_lines_shared_by_a_host_are_all_common(spark):
    rng = random.Random(3)
    menu = [_prose(rng, 4) for _ in range(40)]
    rows = [(i, "\n".join([*menu, _prose(rng, 60)]), "host") for i in range(200)]
    article = "\n".join(_prose(rng, 20) for _ in range(5))
    rows += [(1000 + i, article, "mirror") for i in range(50)]
    for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        assert (r.n_common_words, r.kept) == ((160, False) if r.source == "host" else (0, True))


def test_copies_do_not_hide_common_lines(spark):
    rng = random.Random(6)
    rows = [(i, "subscribe to our letter\n" + _prose(rng, 60), "host") for i in range(60)]
    rows += [(1000 + i, rows[0][1].split("\n")[1], "host") for i in range(4000)]
    found = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {(r.n_common_words, r["count"]) for r in found.groupBy("n_common_words").count().collect()} == {(4, 60), (0, 4000)}


def test_kept_documents_lose_the_common_lines(spark):
    rng = random.Random(4)
    own = {i: _prose(rng, 100) for i in range(60)}
    rows = [(i, "please read our terms of use\n" + t, None, "host", 0, 7, 7) for i, t in own.items()]
    out = corpus_pipeline.keep_good_documents(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in out} == {i: (t, len(t)) for i, t in own.items()}


def test_bpe_equals_the_tokenizers_library(docs, texts, spark):
    import os
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = spark.createDataFrame([(1000, "<|endoftext|>I'll 😀՘ x" + "a" * 3000)], "doc_id long, text string")
    rows = bpe.encode_documents(docs.select("doc_id", "text").union(odd), bpe.read_vocabulary()).collect()
    for r in rows:
        text = texts.get(r.doc_id, "<|endoftext|>I'll 😀՘ x" + "a" * 3000)
        assert r.token_ids == theirs.encode(text, add_special_tokens=False).ids and r.decoded == text


@pytest.mark.parametrize("rounds", [neighbours.MOST_ROUNDS, 0], ids=["searched", "search used up"])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, rounds):
    monkeypatch.setattr(neighbours, "MOST_ROUNDS", rounds)
    rng = np.random.default_rng(5)
    base = rng.standard_normal((30, 16))
    data = [*base, *(base[0] + 0.05 * rng.standard_normal((20, 16))), base[1], base[1]]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(data)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None), (104, rows[0][1], 2)]
    got = {r.vec_id: r for r in neighbours.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(data) / np.linalg.norm(data, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.98
    want = _components(range(len(data)), lambda a, b: close[a, b])
    for i in range(len(data)):
        assert (got[i].n_links, got[i].component_id) == (close[i].sum() - 1, want[i])
    assert all(got[i].n_links == 0 and got[i].kept for i in range(100, 105))


def test_tight_clusters_close_to_each_other_are_linked(spark):
    rng = np.random.default_rng(7)
    centres = np.zeros((2, 16))
    centres[:, 0], centres[1, 1] = 1, 0.17
    data = np.concatenate([c + 0.002 * rng.standard_normal((60, 16)) for c in centres])
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(data)]
    got = neighbours.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(119, 0)}


def test_toxicity_on_held_out_texts():
    # made-up insults
    rng = random.Random(6)
    make = lambda toxic: toxicity.text_terms(_prose(rng, 80) + (" grobnik plonker" if toxic else ""))
    model = toxicity.train([make(True) for _ in range(40)], [make(i % 10 == 0) for i in range(400)], prior=0.1)
    score = lambda terms: model.bias + sum(model.weights.get(t, 0) for t in terms)
    assert all(score(make(True)) > 0 for _ in range(50)) and sum(score(make(False)) > 0 for _ in range(200)) <= 4
    assert toxicity.train([], [], 0.1).weights == {}


def test_language_model_counts_and_probabilities(docs):
    again = docs.where("doc_id = 5").union(docs.where("doc_id in (6, 7)").withColumn("doc_id", F.lit(None)))
    table = docs.union(again)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    score = lambda rows: language_model.score_texts(rows, held_out, bpe.read_vocabulary(), steps=4, rounds=2)
    texts = [(r.doc_id, WORDS.findall((r.text or "").lower()) + [None]) for r in table.collect()]
    learnt = lambda i: i is None or zlib.crc32(str(i).encode()) % 7 != 2
    counts = Counter(w for i, tokens in texts for w in tokens if learnt(i))
    total = counts.total()
    want = [(str(i), not learnt(i), len(tokens), sum(w in counts for w in tokens), total,
             round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens), 6)) for i, tokens in texts]
    rows = score(table).collect()
    assert sorted(want) == sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                                  for r in rows)
    assert all(r.score < 0 for r in rows)
    assert score(docs.limit(0)).collect() == []


def test_language_model_trains_on_every_window(docs, monkeypatch):
    dealt, keep = [], language_model.stored
    monkeypatch.setattr(language_model, "stored", lambda table, purpose: dealt.append((purpose, keep(table, purpose))) or dealt[-1][1])
    # made-up texts with more windows than one trainer takes
    table = docs.sparkSession.range(40).select(F.col("id").alias("doc_id"), F.repeat(F.lit("one two three "), 200).alias("text"))
    language_model.score_texts(table, F.lit(False), bpe.read_vocabulary(), steps=1, rounds=1)
    tables = dict(dealt)
    wanted = sum(-(-(len(r.ids) + 1) // language_model.SCORED) for r in tables["encoded-texts"].collect())
    assert tables["training-windows"].count() == wanted > 4 * language_model.BATCH


@pytest.mark.parametrize("pad, size", [(65_535, 2), (65_536, 4)])
def test_packed_windows_take_little_room_and_keep_every_id(pad, size):
    rows = np.array([[0, 1, pad], [pad, 7, 300]]).astype(language_model._id_kind(pad))
    packed = language_model._packed(rows).to_pylist()
    assert [len(p) for p in packed] == [3 * size] * 2
    assert [np.frombuffer(p, rows.dtype).tolist() for p in packed] == [[0, 1, pad], [pad, 7, 300]]
    assert language_model._packed(rows[:0]).to_pylist() == []


def test_language_model_learns_what_follows_what():
    follows = np.arange(400) % 40
    x, y = language_model.windows_of(follows, end=40, pad=41)
    counts = np.bincount([*follows, 40], minlength=41)
    model = language_model.Attention(41, np.arange(41), counts)
    before = model.score([follows], 40)[0]
    model.fit(x, y, steps=60)
    after = model.score([follows], 40)[0]
    assert after > before / 4
    logp = model.forward(x[:2])["logp"]
    assert np.allclose(np.exp(logp).sum(-1), 1, atol=1e-4)
    copied = language_model.Attention(41, np.arange(41), counts)
    copied.take_weights(model.weights())
    assert copied.score([follows], 40)[0] == after


def test_every_id_is_scored_once():
    for n in (0, 1, 15, 16, 17, 100):
        x, y = language_model.windows_of(np.arange(n), end=500, pad=501)
        assert [t for t in y.ravel() if t != 501] == [*range(n), 500] and len(x) == len(y)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, docs, stage):
    for table in (docs, docs.limit(0), docs.where("text is null")):
        out = stage(spark, table, "")
        assert out.count() <= 2 * table.count()
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert out.columns == docs.columns
