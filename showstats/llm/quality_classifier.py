"""Quality classifier: a linear support vector machine on naive Bayes features.

A document is the set of four-byte sequences in its whole text, hashed to a
fixed number of buckets. Each indicator is scaled by the log ratio of how
often the two classes show it, the vector is brought to unit length, and a
linear hinge-loss model is fitted by dual coordinate descent, block by block of
the training rows; the blocks' weights are averaged. Margins become
probabilities by a sigmoid fitted on training rows that the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showstats.llm.labelled import fold, gram_sets, part, sigmoid_fit, training_rows, with_label
from showstats.llm.storage import stored
from showstats.llm.words import texts

BITS = 16


def log_count_ratios(counts: np.ndarray, alpha: float = 1.0) -> np.ndarray:
    """Log ratio of a bucket's smoothed share among class 1 to that among class 0, from its count in each class."""
    share = (counts + alpha) / (counts + alpha).sum(axis=1, keepdims=True)
    return np.log(share[1]) - np.log(share[0])


def dual_coordinate_descent(
    rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float, epochs: int, seed: int = 7
) -> np.ndarray:
    """Weights of the hinge-loss model over unit-length ratio vectors; the last weight is the offset.

    Each step solves one row's dual variable exactly while the others stay.
    """
    sign = np.where(labels == 1, 1.0, -1.0)
    weights, dual = np.zeros(len(ratios) + 1), np.zeros(len(rows))
    values = [ratios[r] / max(np.linalg.norm(ratios[r]), 1e-9) for r in rows]
    norms = np.array([v @ v + 1.0 for v in values])
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slack = sign[i] * (weights[rows[i]] @ values[i] + weights[-1]) - 1
            new = min(max(dual[i] - slack / norms[i], 0.0), cost)
            if new != dual[i]:
                move = (new - dual[i]) * sign[i]
                weights[rows[i]] += move * values[i]
                weights[-1] += move
                dual[i] = new
    return weights


@dataclass(frozen=True)
class QualityModel:
    """Bucket ratios and weights (2**BITS values each), and the sigmoid's slope and offset."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        out = np.full(len(rows), self.weights[-1])
        for i, r in enumerate(rows):
            ratios = self.ratios[r]
            out[i] += ratios @ self.weights[r] / max(np.sqrt(ratios @ ratios), 1e-9)
        return out

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows) + self.offset, -30, 30)))


def fit(
    documents: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, block_rows: int = 4000,
    cost: float = 1.0, epochs: int = 10, step: float = 1e-4,
) -> QualityModel:
    """Learn labels.quality from all labelled documents outside the held-out fold.

    Three quarters of them give the ratios and weights, in blocks of about
    block_rows, and the rest the sigmoid, with margins counted in ranges of
    width step. One class alone gives its constant share.

    Only texts that give weights are brought together with their labels; the
    others get their margins where they lie, and labels join those.
    """
    spark, size = documents.sparkSession, 1 << BITS
    rest = part("doc_id", 4) == 3
    training = documents.where(fold("doc_id", folds) != held_out)
    found = with_label(training.select("doc_id", rest.alias("rest")), labels, "quality").groupBy("rest", "label").count().collect()
    sizes = {(r["rest"], r["label"]): r["count"] for r in found}
    if len(sizes) < 4:
        good, n = sum(k for (_, y), k in sizes.items() if y), sum(sizes.values())
        share = (good + 1) / (n + 2)
        return QualityModel(np.zeros(size), np.zeros(size + 1), 0.0, float(np.log(share / (1 - share))))
    fitted = stored(spark, training_rows(documents.where(~rest), labels, "quality", folds, held_out), "quality-rows")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * size, dtype=np.int64)
        for batch in batches:
            label = batch["label"].to_numpy()
            for row, t in texts(batch["text"]):
                for held, y in zip(gram_sets(t, BITS), label[row : row + len(t)]):
                    counts[held + np.uint32(y * size)] += 1
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts[held], pa.int64())], ["cell", "n"])

    totals = fitted.select("text", "label").mapInArrow(counted, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * size)  # at most as many rows
    counts[totals.cell] = totals.n
    ratios = log_count_ratios(counts.reshape(2, size))
    shared = spark.sparkContext.broadcast(ratios)

    def descended(block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("label", "ascending")])
        sets = [r for _, t in texts(block["text"]) for r in gram_sets(t, BITS)]
        weights = dual_coordinate_descent(sets, block["label"].to_numpy(), shared.value, cost, epochs)
        held = np.flatnonzero(weights)
        return pa.table({"bucket": pa.array(held, pa.int32()), "weight": pa.array(weights[held], pa.float64())})

    blocks = max(1, round((sizes[False, 0] + sizes[False, 1]) / block_rows))
    found = (
        fitted.select("doc_id", "text", "label", part("doc_id", blocks, salt=1).alias("block"))
        .groupBy("block")
        .applyInArrow(descended, "bucket int, weight double")
        .groupBy("bucket")
        .agg(F.sum("weight").alias("weight"))
        .toPandas()
    )
    weights = np.zeros(size + 1)
    weights[found.bucket] = found.weight / blocks
    model = QualityModel(ratios, weights, 1.0, 0.0)
    unscaled = spark.sparkContext.broadcast(model)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [unscaled.value.margins(gram_sets(t, BITS)) for _, t in texts(batch["text"])]
            margins = pa.array(np.concatenate(found) if found else [], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], margins], ["doc_id", "margin"])

    margins = training.where(rest).select("doc_id", "text").mapInArrow(measured, "doc_id long, margin double")
    ranges = (
        with_label(margins, labels, "quality")
        .groupBy(F.round(F.col("margin") / step).alias("at"))
        .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
        .toPandas()
        .sort_values("at")
    )
    at, good, bad = (ranges[c].to_numpy(dtype=np.float64) for c in ("at", "good", "bad"))
    return QualityModel(ratios, weights, *sigmoid_fit(at * step, good, bad))


def score(documents: DataFrame, model: QualityModel, folds: int = 4, held_out: int = 2, threshold: float = 0.7) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher is better) and predicted (score >= threshold).

    A null text counts as empty; an empty text gets the score of no evidence.
    Repeated rows are scored alike; a row without an id is not held out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(gram_sets(t, BITS)) for _, t in texts(batch["text"])]
            scores = pa.array(np.concatenate(found) if found else [], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double").select(
        "doc_id",
        F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
