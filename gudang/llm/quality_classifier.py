"""A quality classifier: logistic regression over hashed word n-grams.

It learns online with follow-the-regularised-leader updates, which keep most
weights at zero, and scores a text as a sparse dot product.  The n-grams are
single words and pairs, of the words themselves and of their shapes, in which
letters and digits are reduced to signs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gudang.llm.memory import frugal
from gudang.llm.shingles import mix
from gudang.llm.text import words
from gudang.session import settings

# Hash cells, each with a weight.
CELLS = 1 << 18
# Labelled rows to learn from at most, and how often each is seen.
MAX_ROWS = 20_000
PASSES = 3
# A text's features add up to this number.
SCALE = 30.0
# Scores from here on predict the label 1.
THRESHOLD = 0.3


class Learner:
    """Follow-the-regularised-leader for logistic loss, with a rate for each weight."""

    def __init__(self, cells: int = CELLS, rate: float = 0.5, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.pull, self.squares = np.zeros(cells + 1), np.zeros(cells + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        shrunk = np.sign(pull) * self.l1 - pull
        return np.where(np.abs(pull) <= self.l1, 0.0, shrunk / ((self.smooth + np.sqrt(self.squares[at])) / self.rate + self.l2))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        step = (sigmoid(float(w @ values)) - label) * values
        squares = self.squares[at] + step * step
        self.pull[at] += step - (np.sqrt(squares) - np.sqrt(self.squares[at])) / self.rate * w
        self.squares[at] = squares


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _hashes(text: Column) -> list[Column]:
    t = F.coalesce(text, F.lit(""))
    shape = F.regexp_replace(F.regexp_replace(t, r"[\p{Ll}\p{N}]+", "a"), r"\p{Lu}{2,}", "A")
    return [F.transform(words(x), lambda w: F.xxhash64(w)).alias(name) for x, name in ((t, "words"), (shape, "shapes"))]


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The cells of all n-grams of a batch, and the row of each.

    Pairs don't cross rows.
    """
    cells, rows = [], []
    for name, salt in (("words", 1), ("shapes", 2)):
        column = batch.column(batch.schema.get_field_index(name))
        h = column.flatten().to_numpy().view(np.uint64)
        row = np.repeat(np.arange(batch.num_rows), np.diff(column.offsets.to_numpy()))
        same = row[1:] == row[:-1]
        cells += [mix(h + np.uint64(salt)), mix(mix(h[:-1] + np.uint64(salt)) + h[1:])[same]]
        rows += [row, row[:-1][same]]
    return (np.concatenate(cells) % np.uint64(CELLS)).astype(np.int64), np.concatenate(rows)


def train(documents: DataFrame, labels: DataFrame, label: str, text: str = "text", max_rows: int = MAX_ROWS, passes: int = PASSES) -> np.ndarray:
    """Weights learnt from documents that ``labels`` (``doc_id``, 0/1 label) marks.

    At most ``max_rows`` labels count, those first in an order by hash, so
    runs agree and what one task has to hold is bounded.  Rows without a label
    or text are left out.  Without any row every score is one half.
    """

    @frugal
    def featurise(batches):
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                cells, rows = _features(batch)
                both, counts = np.unique(rows * CELLS + cells, return_counts=True)
                ends = np.searchsorted(both, np.arange(batch.num_rows + 1) * CELLS)
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (both % CELLS, counts)]
                yield pa.record_batch([batch.column(2), batch.column(3), *lists], ["order", "label", "cells", "counts"])

    @frugal
    def learn(batches):
        learner, rows = Learner(), []
        for batch in batches:
            for y, cells, counts in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                counts = counts.values.to_numpy()
                rows.append((cells.values.to_numpy(), (counts * (SCALE / max(1, counts.sum()))).astype(np.float32), y))
        for _ in range(passes):
            for cells, values, y in rows:
                learner.learn(np.append(cells, CELLS), np.append(values, 1.0), y)
        yield pa.record_batch([pa.array([learner.weights()], pa.list_(pa.float64()))], ["weights"])

    marked = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1) and doc_id is not null")
    some = marked.withColumn("order", F.xxhash64("doc_id", "label")).orderBy("order").limit(max_rows)
    joined = documents.select("doc_id", F.col(text).alias("text")).where("text is not null").join(F.broadcast(some), "doc_id")
    features = joined.select(*_hashes(F.col("text")), "order", "label").mapInArrow(featurise, "order long, label int, cells array<int>, counts array<int>")
    with settings(documents.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "250"}):
        found = features.orderBy("order").coalesce(1).mapInArrow(learn, "weights array<double>").collect()
    return np.sum([r["weights"] for r in found], axis=0) if found else np.zeros(CELLS + 1)


def score(documents: DataFrame, weights: np.ndarray, text: str = "text", columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The named columns of every row and its ``score`` (0 to 1, higher: label 1 is likelier).

    Null and empty texts have the score of a text without features.  Other
    columns are ignored, and so is one named ``score``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    own = [c for c in columns if c != "score"]

    @frugal
    def apply(batches):
        w = shared.value
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                cells, rows = _features(batch)
                counts = np.bincount(rows, minlength=batch.num_rows)
                total = np.bincount(rows, w[cells], minlength=batch.num_rows)
                scores = sigmoid(w[CELLS] + total * SCALE / np.maximum(counts, 1))
                yield pa.record_batch([*batch.column(2).flatten(), pa.array(scores)], [*own, "score"])

    kept = documents.select(*_hashes(F.col(text)), F.struct(*own).alias("own"))
    kinds = kept.schema["own"].dataType
    return kept.mapInArrow(apply, T.StructType([*kinds.fields, T.StructField("score", T.DoubleType())]))
