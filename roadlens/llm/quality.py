"""Text quality by a factorisation machine.

A text is a sparse row: its hashed words, statistics of its structure in steps (case,
punctuation, repetition, line and word lengths) and, optionally, numeric metadata columns.
The score adds a weight for each feature and, for each pair of features, the product of
their low-rank factors. The pairs cost linear time: their sum is half of the difference
between the square of the factors' sum and the sum of their squares.

The machine is fitted in NumPy on a bounded sample of labelled rows (``TRAIN_ROWS``), which
only carries feature numbers to the driver; all rows are scored in Arrow batches.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import held_out, read_table, unused

#: Labelled rows that a model is fitted on, at most.
TRAIN_ROWS = 6_000
KEEP_SCORE = 0.7
WORD_FEATURES = 1 << 16
STEPS = 24
STATISTICS = 12
FACTORS = 8
REMEMBERED_WORDS = 100_000


class _WordNumbers(dict):
    """Remembers the hashed feature of each word, up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = number = zlib.crc32(word.encode()) % WORD_FEATURES
        return number


_numbers = _WordNumbers()


def _step(value: float) -> int:
    return min(STEPS - 1, max(0, int(value)))


def structure(text: str, words: list[str]) -> list[int]:
    """Each statistic's step, from 0 to STEPS - 1."""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    n, n_words, lines = max(1, int(counts.sum())), max(1, len(words)), text.split("\n")
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    letters = upper + lower + counts[128:].sum()
    blank = counts[9:14].sum() + counts[32]
    share = STEPS - 1e-6
    return [
        _step(np.log2(n)), _step(2 * n / n_words), _step(share * letters / n), _step(share * upper / max(1, letters)),
        _step(4 * share * digits / n), _step(4 * share * (n - letters - digits - blank) / n),
        _step(share * len(set(words)) / n_words), _step(share * sum(map(eq, words, words[1:])) / n_words),
        _step(share * len(set(lines)) / len(lines)), _step(2 * np.log2(1 + n_words / len(lines))),
        _step(8 * share * (counts[124] + counts[60] + counts[62] + counts[123] + counts[125]) / n),
        _step(8 * share * (counts[33] + counts[63]) / n),
    ]


def features(text: str, metadata: Sequence[float | None] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text. Words share a weight of one, however many."""
    words = text.split()
    steps = structure(text, words) + [0 if x is None else 1 + _step(np.log2(1 + abs(x))) for x in metadata]
    known = list({_numbers[w] for w in words})
    numbers = np.array(known + [WORD_FEATURES + i * (STEPS + 1) + step for i, step in enumerate(steps)], np.int32)
    values = np.ones(len(numbers), np.float32)
    values[:len(known)] = 1 / np.sqrt(max(1, len(known)))
    return numbers, values


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each row and its sums of factors; rows begin at ``starts``."""
        scaled = self.factors[numbers] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = (sums**2 - np.add.reduceat(scaled**2, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[numbers] * values, starts) + pairs, sums

    def probability(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        if not rows:
            return np.empty(0)
        numbers, values, starts = _joined(rows)
        return 1 / (1 + np.exp(-np.clip(self.raw(numbers, values, starts)[0].astype(float), -30, 30)))


def _joined(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum([0] + [len(r[0]) for r in rows[:-1]])
    return np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]), starts


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, *, epochs: int = 12,
        batch: int = 128, rate: float = 0.1, shrink: float = 1e-4) -> FactorisationMachine:
    """Fit by mini-batches with a step size for each parameter (AdaGrad). Always the same for the same rows."""
    rng = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(size, np.float32),
                                 rng.normal(0, 0.02, (size, FACTORS)).astype(np.float32))
    if not len(labels):
        return model
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.bias = float(np.log(share / (1 - share)))
    seen_w, seen_f = np.full(size, 1e-4, np.float32), np.full((size, FACTORS), 1e-4, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            numbers, values, starts = _joined([rows[i] for i in chosen])
            raw, sums = model.raw(numbers, values, starts)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen)
            row = np.repeat(np.arange(len(chosen)), np.diff(np.append(starts, len(numbers))))
            used, place = np.unique(numbers, return_inverse=True)
            each = error[row] * values
            slope_w = np.bincount(place, each, len(used)) + shrink * model.weights[used]
            inner = sums[row] - model.factors[numbers] * values[:, None]
            slope_f = np.stack([np.bincount(place, each * inner[:, k], len(used)) for k in range(FACTORS)], axis=1)
            slope_f += shrink * model.factors[used]
            seen_w[used] += slope_w**2
            seen_f[used] += slope_f**2
            model.weights[used] -= rate * slope_w / np.sqrt(seen_w[used])
            model.factors[used] -= rate / 4 * slope_f / np.sqrt(seen_f[used])
            model.bias -= rate * float(error.sum())
    return model


def learn(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ()) -> FactorisationMachine:
    """Fit on documents that have a label ``quality`` (0 or 1) and are not held out.

    At most TRAIN_ROWS rows are used, picked by a hash of the id. Without labels every text
    has the same score.
    """
    @F.arrow_udf("struct<numbers:array<int>,values:array<float>>")
    def sparse(texts: pa.Array, *others: pa.Array) -> pa.Array:
        made = [features(t.as_py() or "", [o.as_py() for o in rest]) for t, *rest in zip(texts, *others)]
        return pa.array([{"numbers": n, "values": v} for n, v in made],
                        pa.struct({"numbers": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}))

    docs = docs.select("doc_id", "text", *(column for column in metadata if column not in ("doc_id", "text")))
    y = unused(docs, "label")
    marked = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias(y))
    chosen = marked.where(~held_out(F.col("doc_id"))).join(docs.select("doc_id").distinct(), "doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS)
    known = docs.join(F.broadcast(chosen), "doc_id")  # at most TRAIN_ROWS ids
    columns = [F.col(c).cast("double") for c in metadata]
    rows = known.select("doc_id", F.col(y).alias("y"), sparse("text", *columns).alias("x")).toArrow().sort_by("doc_id")
    pairs = [(np.array(x["numbers"], np.int32), np.array(x["values"], np.float32)) for x in rows["x"].to_pylist()]
    return fit(pairs, rows["y"].to_numpy().astype(np.float32), WORD_FEATURES + (STATISTICS + len(metadata)) * (STEPS + 1))


def score(spark: SparkSession, model: FactorisationMachine, text: Column, metadata: Sequence[Column] = ()) -> Column:
    """Quality (double, 0 to 1) of whole texts. A NULL text is scored as an empty one."""
    shared = spark.sparkContext.broadcast(model)  # a few megabytes, fixed by the number of features

    @F.arrow_udf("double")
    def quality(texts: pa.Array, *others: pa.Array) -> pa.Array:
        scores = []
        for at in range(0, len(texts), 256):
            part = zip(texts[at:at + 256], *(o[at:at + 256] for o in others))
            scores.append(shared.value.probability([features(t.as_py() or "", [o.as_py() for o in rest])
                                                    for t, *rest in part]))
        return pa.array(np.concatenate([*scores, np.empty(0)]), pa.float64())

    return quality.asNondeterministic()(text, *(c.cast("double") for c in metadata))


def with_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("n_chars",),
                 column: str = "quality_score") -> DataFrame:
    """``docs`` with its score, learned from its labelled rows, as ``column`` (one of that name is replaced)."""
    model = learn(docs, labels, metadata)
    return docs.withColumn(column, score(docs.sparkSession, model, F.col("text"), [F.col(c) for c in metadata]))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document, and say whether it is good enough to train on."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "n_chars")
    scored = with_quality(docs, read_table(spark, source_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"))
