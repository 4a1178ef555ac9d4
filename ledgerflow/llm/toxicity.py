"""Score texts for toxicity, learning from confirmed toxic texts and unlabelled ones.

Few texts are labelled, and unlabelled text holds toxic texts too. The model
is trained as if all of it were clean, and the share of toxic texts expected
in it is taken back out of the risk. That difference can't truly be below
zero; where training would push it there, the step is reversed.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.text import whole_text

LETTERS = re.compile(r"[^\W\d_]+")

#: Letters in the beginnings of words that count as terms.
STEMS = (5, 7)


class Model(NamedTuple):
    weights: dict[str, float]
    bias: float


def text_terms(text: str) -> set[str]:
    """The distinct words of letters in a text, in lower case, and their beginnings.

    A beginning ends in a hyphen; it stands for the inflected and compound
    forms of a word, of which each alone is rare.
    """
    words = set(LETTERS.findall(text.lower()))
    return words | {w[:n] + "-" for n in STEMS for w in words if len(w) >= n}


def train(toxic: list[set[str]], unlabelled: list[set[str]], prior: float, terms: int = 150,
          steps: int = 400, decay: float = 2e-2, rate: float = 0.05) -> Model:
    """Fit a logistic model of terms by the non-negative risk of positive and unlabelled texts.

    Its terms are those that tell toxic texts from unlabelled ones best: found
    in many of the toxic texts, two at least, and in few of the others. The
    model keeps the best ``terms`` of them. ``prior`` is the share of toxic
    texts among the unlabelled ones.
    """
    in_toxic, in_all = Counter(), Counter()
    for text in toxic:
        in_toxic.update(text)
    for text in unlabelled:
        in_all.update(t for t in text if in_toxic[t] > 1)
    share = {t: n / max(len(toxic), 1) for t, n in in_toxic.items() if n > 1}
    telling = {t: s * np.log(s * (len(unlabelled) + 1) / (in_all[t] + 1)) for t, s in share.items()}
    chosen = {t: i for i, t in enumerate(sorted(telling, key=lambda t: (-telling[t], t))[:terms])}

    def matrix(texts: list[set[str]]) -> np.ndarray:
        out = np.zeros((len(texts), len(chosen) + 1), np.float32)
        out[:, -1] = 1
        for row, text in zip(out, texts):
            row[[chosen[t] for t in text if t in chosen]] = 1
        return out

    if not toxic or not unlabelled:
        return Model({}, float(np.log(max(prior, 1e-6) / (1 - min(prior, 0.5)))))
    positive, other = matrix(toxic), matrix(unlabelled)
    w = np.zeros(len(chosen) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p, u = positive @ w, other @ w
        sure, held = 1 / (1 + np.exp(-p)), 1 / (1 + np.exp(-u))
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        clean = held @ other / len(other) - prior * (sure @ positive) / len(positive)
        gradient = -clean if clean_risk < 0 else prior * ((sure - 1) @ positive) / len(positive) + clean
        gradient[:-1] += decay * prior * w[:-1]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return Model({t: float(w[i]) for t, i in chosen.items()}, float(w[-1]))


def _terms_of(docs: DataFrame, known: set[str] | None = None) -> list[set[str]]:
    """The terms of a bounded number of documents, or those among the known terms."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([" ".join(sorted(text_terms(t) if known is None else text_terms(t) & known)) for t in batch.column("text").to_pylist()])], ["terms"])

    found = docs.select(whole_text(F.col("text")).alias("text")).mapInArrow(read, "terms string")
    return [set(map(sys.intern, r.terms.split())) for r in found.toLocalIterator()]


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 4_000, most_unlabelled: int = 8_000) -> Model:
    """Train on documents (doc_id, text) and labels (doc_id, toxic), of which only 1 says anything sure.

    At most ``most_toxic`` confirmed and ``most_unlabelled`` other documents
    are used, chosen by a hash of their ids, so the driver holds a bounded
    number of terms. The share of toxic documents among the labelled ones
    serves as the prior. Without toxic documents every text scores the prior.
    """
    known = labels.where("toxic is not null and doc_id is not null")
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = known.where("toxic = 1").select("doc_id").distinct()
    lot = F.xxhash64("doc_id")
    others = docs.select("doc_id").join(toxic, "doc_id", "left_anti")
    sampled = lambda ids, most: docs.join(
        stored(ids.orderBy(lot).limit(most), "toxicity-sample"), "doc_id", "left_semi")
    # a model has only terms of two toxic texts or more, so no others need to reach the driver
    found = _terms_of(sampled(toxic, most_toxic))
    repeated = {t for t, n in Counter(t for terms in found for t in terms).items() if n > 1}
    found = [terms & repeated for terms in found]
    return train(found, _terms_of(sampled(others, most_unlabelled), repeated), prior=min(max(prior, 1e-3), 0.5))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with ``score``, the chance that a text is toxic, in place of ``text``.

    A column named score is replaced. A missing or empty text gets the score of
    a text that holds no known term. Repeated rows score alike, and an empty
    table gives an empty one.
    """
    docs = docs.drop("score")
    known = model.weights.keys()
    kept = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [model.bias + sum(model.weights[t] for t in sorted(known & text_terms(text or "")))
                    for text in batch.column("text").to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -700, 700)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, "score"])

    schema = docs.select(*kept).schema.add("score", "double")
    return docs.mapInArrow(score, schema)
