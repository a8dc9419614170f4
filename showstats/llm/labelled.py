"""Training rows of labelled documents, and features shared by the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showstats.llm.words import Texts, byte_grams


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from its id alone: crc32 of the id as text, modulo folds; null without an id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def part(doc_id: str, parts: int, salt: int = 0) -> Column:
    """One of ``parts`` even shares of the documents, from the id alone and independent of the folds."""
    return F.pmod(F.xxhash64(doc_id, F.lit(salt)), F.lit(parts)).cast("int")


def with_label(rows: DataFrame, labels: DataFrame, label: str, hint: str | None = None) -> DataFrame:
    """The rows of labelled documents, with their label (0 or 1); other labels are left out.

    hint names the join that Spark is to use.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    return rows.join(known.hint(hint) if hint else known, "doc_id")


def training_rows(documents: DataFrame, labels: DataFrame, label: str, folds: int = 1, held_out: int = -1) -> DataFrame:
    """doc_id, text and label (0 or 1) of all labelled documents outside the held-out fold.

    Labels are as many as documents, so they are dealt out by id with the texts
    and never sent whole to every task. Each text moves once and is not sorted.
    """
    texts = documents.where(fold("doc_id", folds) != held_out).select("doc_id", "text")
    return with_label(texts, labels, label, "shuffle_hash")


def gram_sets(t: Texts, bits: int) -> list[np.ndarray]:
    """For each document the ascending buckets of the n-grams that it holds.

    The n-grams are its four-byte sequences and, in the first ten buckets, the
    tenths of its words that repeat the word before them.
    """
    grams, whole = byte_grams(t, bits)
    hashes, rows = t.word_hashes(), t.word_rows()
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
    tenths = 10 * np.bincount(rows[again], minlength=len(t)) // np.maximum(t.n_words, 1)
    seen, out = np.zeros(1 << bits, dtype=bool), []
    for a, b, tenth in zip(t.offsets[:-1], t.offsets[1:], tenths):
        seen[grams[a:b][whole[a:b]]] = True
        seen[:10] = False
        seen[:tenth] = True
        found = np.flatnonzero(seen).astype(np.uint32)
        seen[found] = False
        out.append(found)
    return out


def sigmoid_fit(margins: np.ndarray, good: np.ndarray, bad: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt scaling with smoothed targets).

    good and bad: how many rows of class 1 and 0 have each margin.
    """
    n1, n0, n = good.sum(), bad.sum(), good + bad
    goal = (good * (n1 + 1) / (n1 + 2) + bad / (n0 + 2)) / n
    x = np.column_stack((margins, np.ones(len(margins))))
    w = np.array([1.0, np.log((n1 + 1) / (n0 + 1))])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T * (n * p * (1 - p)) @ x + 1e-3 * np.eye(2), x.T @ (n * (goal - p)) - 1e-3 * w)
        w = w + np.clip(step, -2, 2)
    return float(w[0]), float(w[1])
