"""Score texts with a small causal self-attention model over subword ids.

The model reads a window of subword ids and predicts the class of the next
one; within a class, ids share the probability by how often the corpus uses
them. Windows overlap: each one scores its second half, with the first half
as context, so every id of a text is scored once.

Training goes in rounds. In each, windows from all places of all texts are
dealt to trainers, which fit the same weights side by side with numpy; the
averages of what they learnt start the next round. The larger the corpus, the
more trainers there are, so none ever holds more than its share.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.llm.bpe import _chunks as text_chunks, load
from ledgerflow.llm.shingles import mix, word_hashes
from ledgerflow.llm.storage import stored
from ledgerflow.llm.text import whole_text

WINDOW, SCORED = 32, 16
WIDTH, HIDDEN, CLASSES = 24, 48, 320
#: Ids with a class of their own; the others share the rest by what comes before them.
COMMON = 256
#: The commonest ids are told apart as what comes before an id, and all others counted as one more.
CONTEXTS = 63
#: Windows in a training step.
BATCH = 256
#: Windows that are scored together.
TOGETHER = 64
#: Words in more documents than one in so many are looked up by every task. Documents have
#: a bounded number of words on average, so such words are a bounded number too.
FREQUENT = 500
#: Ids or words of a batch that are worked on at once.
PIECE = 500_000


def windows_of(ids: np.ndarray, end: int, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Input windows and the ids to predict from their second halves; pad fills the edges."""
    inputs, targets = np.concatenate([[end], ids]), np.concatenate([ids, [end]])
    rows = -(-len(inputs) // SCORED)
    padded = np.full((rows + 1) * SCORED, pad)
    padded[SCORED:SCORED + len(inputs)] = inputs
    wanted = np.full(rows * SCORED, pad)
    wanted[:len(targets)] = targets
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::SCORED], wanted.reshape(rows, SCORED)


class Attention:
    """One layer of causal attention and one hidden layer, predicting the next id's class."""

    def __init__(self, ids: int, classes: np.ndarray, counts: np.ndarray) -> None:
        rng = np.random.default_rng(3)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.pad, self.classes = ids, classes
        self.p = {"ids": draw(ids + 1, WIDTH) * np.float32(100), "places": draw(WINDOW, WIDTH), "q": draw(WIDTH, WIDTH),
                  "k": draw(WIDTH, WIDTH), "v": draw(WIDTH, WIDTH), "in": draw(2 * WIDTH, HIDDEN),
                  "out": draw(HIDDEN, CLASSES) * np.float32(0.1)}
        sizes = np.bincount(classes, counts + 1, CLASSES)
        self.p["bias"] = np.log(np.maximum(sizes, 1) / sizes.sum()).astype(np.float32)
        self.inside = np.log((counts + 1) / sizes[classes])
        later = np.arange(WINDOW)[None, :] > np.arange(SCORED)[:, None] + WINDOW - SCORED
        self.mask = np.where(later, np.float32(-1e9), np.float32(0))

    def forward(self, x: np.ndarray) -> dict[str, np.ndarray]:
        p, c = self.p, {"x": x}
        c["e"] = p["ids"][x] + p["places"]
        c["last"] = c["e"][:, -SCORED:]
        c["q"], c["k"], c["v"] = c["last"] @ p["q"], c["e"] @ p["k"], c["e"] @ p["v"]
        s = c["q"] @ c["k"].transpose(0, 2, 1) / np.float32(np.sqrt(WIDTH)) + self.mask
        s += np.where(x == self.pad, np.float32(-1e9), np.float32(0))[:, None, :]
        s = np.exp(s - s.max(-1, keepdims=True))
        c["a"] = s / s.sum(-1, keepdims=True)
        c["both"] = np.concatenate([c["last"], c["a"] @ c["v"]], -1)
        c["h"] = np.maximum(c["both"] @ p["in"], 0)
        logits = c["h"] @ p["out"] + p["bias"]
        logits -= logits.max(-1, keepdims=True)
        c["logp"] = logits - np.log(np.exp(logits).sum(-1, keepdims=True))
        return c

    def gradients(self, c: dict[str, np.ndarray], y: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean loss; those of "ids" are for the ids in use, which come second."""
        p, real = self.p, (y != self.pad)
        flat = lambda z: z.reshape(-1, z.shape[-1])
        d = np.exp(c["logp"])
        b, t = np.nonzero(real)
        d[b, t, self.classes[y[b, t]]] -= 1
        d *= (real / real.sum())[..., None].astype(np.float32)
        g = {"out": flat(c["h"]).T @ flat(d), "bias": flat(d).sum(0)}
        dh = (d @ p["out"].T) * (c["h"] > 0)
        g["in"] = flat(c["both"]).T @ flat(dh)
        dboth = dh @ p["in"].T
        dlast, dmixed = dboth[..., :WIDTH].copy(), dboth[..., WIDTH:]
        da, dv = dmixed @ c["v"].transpose(0, 2, 1), c["a"].transpose(0, 2, 1) @ dmixed
        ds = c["a"] * (da - (da * c["a"]).sum(-1, keepdims=True)) / np.float32(np.sqrt(WIDTH))
        dq, dk = ds @ c["k"], ds.transpose(0, 2, 1) @ c["q"]
        g["q"], g["k"], g["v"] = flat(c["last"]).T @ flat(dq), flat(c["e"]).T @ flat(dk), flat(c["e"]).T @ flat(dv)
        de = dk @ p["k"].T + dv @ p["v"].T
        de[:, -SCORED:] += dlast + dq @ p["q"].T
        g["places"] = de.sum(0)
        order = np.argsort(c["x"], axis=None, kind="stable")
        used, starts = np.unique(c["x"].ravel()[order], return_index=True)
        g["ids"] = np.add.reduceat(flat(de)[order], starts)
        return g, used

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int, progress: tuple[float, float] = (0, 1),
            rate: float = 0.01) -> None:
        """Take the windows in random order, again and again, for so many steps, or more until each was taken.

        ``progress`` says which part of the whole training this is; the rate falls along it.
        """
        rng, steps = np.random.default_rng(4), max(steps, -(-len(x) // BATCH))
        order = np.resize(rng.permutation(len(x)), (steps, min(BATCH, len(x))))
        mean, spread = ({n: np.zeros_like(w) for n, w in self.p.items()} for _ in range(2))
        for step, rows in enumerate(order, 1):
            gradients, used = self.gradients(self.forward(x[rows]), y[rows])
            done = progress[0] + (progress[1] - progress[0]) * step / steps
            slow = rate * min(1, step / 20) * (1 - 0.9 * done)
            for n, g in gradients.items():
                at = used if n == "ids" else slice(None)
                m, v = 0.9 * mean[n][at] + 0.1 * g, 0.99 * spread[n][at] + 0.01 * g * g
                mean[n][at], spread[n][at] = m, v
                self.p[n][at] -= (slow * m / (1 - 0.9 ** step)
                                  / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def weights(self) -> np.ndarray:
        """All weights as rows of ``WIDTH`` numbers."""
        flat = np.concatenate([w.ravel() for w in self.p.values()])
        return np.pad(flat, (0, -len(flat) % WIDTH)).reshape(-1, WIDTH)

    def take_weights(self, rows: np.ndarray) -> None:
        flat, at = rows.ravel(), 0
        for name, w in self.p.items():
            self.p[name] = flat[at:at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def score(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """log10 probability of each text, its end included."""
        parts = [windows_of(t, end, self.pad) for t in texts]
        x, y = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        sums = np.zeros(len(x))
        for i in range(0, len(x), TOGETHER):
            logp, wanted = self.forward(x[i:i + TOGETHER])["logp"], y[i:i + TOGETHER]
            known = np.where(wanted == self.pad, 0, wanted)
            each = np.take_along_axis(logp, self.classes[known][..., None], -1)[..., 0] + self.inside[known]
            sums[i:i + TOGETHER] = np.where(wanted == self.pad, 0, each).sum(1)
        return np.add.reduceat(sums, np.cumsum([0, *(len(p[0]) for p in parts[:-1])])) / np.log(10)


def id_classes(before: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A class for every id: the most common ones alone, the others by what comes before them.

    ``before`` counts, for each id, the contexts it follows.
    """
    order = np.argsort(-counts, kind="stable")
    common = np.full(len(counts), COMMON)
    common[order[:COMMON]] = np.arange(COMMON)
    traits = np.sqrt((before + before.sum(0) / max(before.sum(), 1)) / (before.sum(1, keepdims=True) + 1))
    rest, groups = order[COMMON:], CLASSES - COMMON
    centres = traits[rest[:groups]]
    for _ in range(8):
        near = (traits[rest] @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, traits[rest])
        sizes = np.bincount(near, minlength=groups)[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    classes = common.copy()
    classes[rest] = COMMON + near
    return classes


def _pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in pieces with about ``PIECE`` elements in the lists of a column, or one row that has more."""
    ends = np.cumsum(batch.column(column).value_lengths().to_numpy())
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + PIECE, "right")))
        yield batch.slice(start, end - start)
        start = end


def _lists(parts: list[np.ndarray], kind: type) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)], dtype=np.int32),
                                    np.concatenate([np.empty(0, kind), *parts]).astype(kind))


def _id_kind(pad: int) -> type:
    """The smallest kind of number that holds all ids and the pad, which is the highest of them."""
    return np.uint16 if pad < 2 ** 16 else np.int32


def _packed(rows: np.ndarray) -> pa.Array:
    """Each row of numbers as its bytes."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())])


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, held_out, ids, words, times): subword ids, and the distinct words with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(shared.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in text_chunks(texts):
                hashes, bounds = word_hashes([t.encode() for t in texts[start:end]])
                words, times = zip(*(np.unique(hashes[bounds[i]:bounds[i + 1]].view(np.int64), return_counts=True)
                                     for i in range(end - start)))
                part = batch.slice(start, end - start).select(["doc_id", "held_out"])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, _lists(bpe.encode(texts[start:end]), np.int32), _lists(words, np.int64),
                     _lists(times, np.int32)],
                    ["doc_id", "held_out", "ids", "words", "times"])

    return docs.select("doc_id", "held_out", whole_text(F.col("text")).alias("text")).mapInArrow(
        read, "doc_id long, held_out boolean, ids array<int>, words array<long>, times array<int>")


def _id_counts(training: DataFrame, contexts: np.ndarray) -> np.ndarray:
    """How often the training texts use each id after each context; ``contexts`` names that of every id.

    At most one row for each id of the vocabulary reaches the driver.
    """
    size, kinds = len(contexts), int(contexts.max()) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * kinds, np.int64)
        for batch in batches:
            for piece in _pieces(batch, "ids"):
                ids = piece.column("ids").flatten().to_numpy()
                before = contexts[np.roll(ids, 1)]
                lengths = piece.column("ids").value_lengths().to_numpy()
                # what comes before a text counts as rare
                before[(np.cumsum(lengths) - lengths)[lengths > 0]] = kinds - 1
                places, times = np.unique(ids * np.int64(kinds) + before, return_counts=True)
                total[places] += times
        total = total.reshape(size, kinds)
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["id", *names])

    names = [f"n{i}" for i in range(kinds)]
    found = (training.select("ids").mapInArrow(count, ", ".join(f"{name} long" for name in ["id", *names]))
             .groupBy("id").agg(*[F.sum(name).alias(name) for name in names]).toPandas())
    counts = np.zeros((size, kinds), np.int64)
    counts[found["id"].to_numpy(np.int64)] = found[names].to_numpy(np.int64)
    return counts


def _training_windows(training: DataFrame, end: int, pad: int, rounds: int, trainers: int) -> DataFrame:
    """(round, trainer, lot, ids): all windows of the training texts, each with the ids to predict.

    Lots are drawn from the document's id and the window's place in the text.
    Windows overlap and so hold every id twice, which is why ids are packed.
    """
    kind = _id_kind(pad)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch, "ids"):
                keys = piece.column("doc_id").fill_null(0).to_numpy().astype(np.uint64)
                lots, found = [np.empty(0, np.uint64)], [np.empty((0, WINDOW + 1), kind)]
                for key, ids in zip(keys, piece.column("ids")):
                    x, y = windows_of(ids.values.to_numpy(), end, pad)
                    lot = mix(mix(np.full(len(x), key)) + np.arange(len(x), dtype=np.uint64))
                    lots.append(lot)
                    # a window's targets are its second half, one place on
                    found.append(np.hstack([x[:, :WINDOW - SCORED + 1], y]).astype(kind))
                lot = mix(np.concatenate(lots))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((lot % np.uint64(rounds)).astype(np.int32)),
                     pa.array((lot // np.uint64(rounds) % np.uint64(trainers)).astype(np.int32)),
                     pa.array(lot.view(np.int64)), _packed(np.concatenate(found))],
                    ["round", "trainer", "lot", "ids"])

    return training.select("doc_id", "ids").mapInArrow(deal, "round int, trainer int, lot long, ids binary")


def train(model: Attention, training: DataFrame, end: int, steps: int, rounds: int) -> None:
    """Fit the model to all windows of the training texts.

    Each trainer takes about ``steps`` steps a round. A corpus too small to
    keep one trainer busy is used more than once.
    """
    windows = training.agg(F.sum(F.ceil((F.size("ids") + 1) / SCORED))).first()[0] or 0
    trainers = max(1, round(windows / (rounds * steps * BATCH)))
    dealt = stored(_training_windows(training, end, model.pad, rounds, trainers), "training-windows")
    columns, kind = [f"w{i}" for i in range(WIDTH)], _id_kind(model.pad)
    for step in range(rounds):
        shared = training.sparkSession.sparkContext.broadcast(model)

        def learn(table: pa.Table) -> pa.Table:
            packed = b"".join(table.sort_by("lot").column("ids").to_pylist())
            ids = np.frombuffer(packed, kind).astype(np.int32).reshape(-1, WINDOW + 1)
            own = copy.deepcopy(shared.value)
            own.fit(ids[:, :-1], ids[:, WINDOW - SCORED + 1:], steps, (step / rounds, (step + 1) / rounds))
            rows = own.weights()
            changed = np.flatnonzero((rows != shared.value.weights()).any(1))
            return pa.table([pa.array(changed), *map(pa.array, rows[changed].T.astype(np.float64))], ["place", *columns])

        learnt = (dealt.where(F.col("round") == step).groupBy("trainer")
                  .applyInArrow(learn, "place long, " + ", ".join(f"{c} double" for c in columns))
                  .groupBy("place").agg(*[F.avg(c).alias(c) for c in columns]).toPandas())
        rows = model.weights()
        rows[learnt["place"].to_numpy(np.int64)] = learnt[columns].to_numpy(np.float64)
        model.take_weights(rows)


def _word_scores(encoded: DataFrame, training: DataFrame) -> tuple[DataFrame, int, int]:
    """(row, known, logs) from the training texts' word counts, with all their words and distinct words.

    ``logs`` sums log10(count + 1) over a text's words. Frequent words are
    looked up inside the tasks, the others by a join.
    """
    words = training.select(F.explode(F.arrays_zip("words", "times")).alias("w"))
    counts = stored(words.groupBy("w.words").agg(F.sum("w.times").alias("count"), F.count("*").alias("texts"))
                    .withColumnRenamed("words", "word"), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    common = (counts.where(F.col("texts") > max(20, training.count() // FREQUENT)).orderBy("word")
              .select("word", "count").toPandas())
    known_words, known_counts = common["word"].to_numpy(np.int64), common["count"].to_numpy(np.int64)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in _pieces(whole, "words")):
            owner = np.repeat(np.arange(batch.num_rows), batch.column("words").value_lengths().to_numpy())
            word, times = batch.column("words").flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            spot = np.minimum(np.searchsorted(known_words, word), max(len(known_words) - 1, 0))
            hit = known_words[spot] == word if len(known_words) else np.zeros(len(word), bool)
            logs = np.zeros(len(word))
            logs[hit] = times[hit] * np.log10(known_counts[spot[hit]] + 1)
            rare = np.bincount(owner[~hit], minlength=batch.num_rows)
            lists = lambda values: pa.ListArray.from_arrays(np.cumsum([0, *rare], dtype=np.int32), pa.array(values[~hit]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.bincount(owner, times * hit, batch.num_rows).astype(np.int64)),
                 pa.array(np.bincount(owner, logs, batch.num_rows)), lists(word), lists(times)],
                ["row", "known", "logs", "words", "times"])

    looked = encoded.select("row", "words", "times").mapInArrow(
        look_up, "row long, known long, logs double, words array<long>, times array<int>")
    rare = (looked.select("row", F.explode(F.arrays_zip("words", "times")).alias("w"))
            .select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times")).join(counts, "word")
            .select("row", F.col("times").cast("long").alias("known"),
                    (F.col("times") * F.log10(F.col("count") + 1)).alias("logs")))
    return (looked.select("row", "known", "logs").union(rare)
            .groupBy("row").agg(F.sum("known").alias("known"), F.sum("logs").alias("logs")), total, distinct)


def score_texts(docs: DataFrame, held_out: Column, vocabulary: str, steps: int = 400, rounds: int = 4) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of each row of ``docs``.

    ``docs`` needs doc_id and text. Both scores are log10 probabilities:
    base_score by smoothed word counts, score by the attention model. Words
    and ids are counted over all texts that are not held out, and the weights
    are fitted to all windows of these texts.

    A missing or empty text is one end token. Repeated rows count as often as
    they are there, a missing ``held_out`` is false, and an empty table gives
    no scores.
    """
    bpe = load(vocabulary)
    end, size = max(bpe.special.values()), len(bpe.token_bytes)
    marked = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    encoded = stored(encode_texts(marked, vocabulary).withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    training = encoded.where("not held_out")
    ends = training.count()
    counts = _id_counts(training, np.zeros(size, np.int64))[:, 0]
    counts[end] += ends
    contexts = np.full(size, CONTEXTS)
    contexts[np.argsort(-counts, kind="stable")[:CONTEXTS]] = np.arange(CONTEXTS)
    model = Attention(size, id_classes(_id_counts(training, contexts), counts), counts)
    if ends:
        train(model, training, end, steps, rounds)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, ids = np.empty(batch.num_rows), batch.column("ids")
            for i in range(0, batch.num_rows, 64):
                scores[i:i + 64] = shared.value.score([x.values.to_numpy() for x in ids[i:i + 64]], end)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "held_out", "n_tokens")), pa.array(scores)],
                ["row", "doc_id", "held_out", "n_tokens", "score"])

    n_tokens = F.aggregate("times", F.lit(1).cast("long"), lambda total, n: total + n).alias("n_tokens")
    scored = encoded.select("row", "doc_id", "held_out", n_tokens, "ids").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, score double")
    words, total, distinct = _word_scores(encoded, training)
    smoothed = float(np.log10(total + ends + distinct + 2)) if ends else 0.0
    return scored.join(words, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.coalesce("known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total + ends).cast("long").alias("train_tokens"),
        (F.coalesce("logs", F.lit(0.0)) + F.lit(float(np.log10(ends + 1)))
         - F.col("n_tokens") * F.lit(smoothed)).alias("base_score"), "score")
