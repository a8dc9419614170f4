"""Quality rules: text statistics with fixed limits, then a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed four-byte sequences are compared: one of trusted
documents, one of the whole raw corpus. A document's score is the mean log
ratio over its own sequences. Every document above the threshold is kept; no
random draw is involved, so reruns keep the same documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showstats.llm.labelled import part, training_rows, with_label
from showstats.llm.words import BYTES, LEADING, SPACE, Texts, byte_grams, hash_spans, mix, texts, windows

BITS = 16
WINDOW = 8
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _within(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same document."""
    return mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)))


def text_statistics(t: Texts) -> dict[str, np.ndarray]:
    """For each document:

    n_words: its words; word_chars: characters in words; n_symbols: characters
    of ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words inside a run of eight words found twice or more.
    """
    start, end, rows = t.lines()
    worded = np.searchsorted(t.start, end) > np.searchsorted(t.start, start)
    start, end, rows = start[worded], end[worded], rows[worded]
    keys = _within(rows, hash_spans(t.data, start, end, BYTES))
    once = np.unique(keys, return_index=True)[1]
    dup_lines = np.bincount(rows, minlength=len(t)) - np.bincount(rows[once], minlength=len(t))

    found, first = windows(t.word_hashes(lower=False), t.first, WINDOW)
    word_rows = t.word_rows()
    keys = _within(word_rows[first], found)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edge = np.zeros(len(word_rows) + 1, dtype=np.int64)
    np.add.at(edge, first[again], 1)
    np.add.at(edge, first[again] + WINDOW, -1)
    covered = np.cumsum(edge[:-1]) > 0
    return {
        "n_words": t.n_words,
        "word_chars": t.sums((LEADING & ~SPACE)[t.data]),
        "n_symbols": t.sums(SYMBOLS[t.data]),
        "n_dup_lines": dup_lines,
        "n_repeat_words": np.bincount(word_rows[covered], minlength=len(t)),
    }


def mean_ratios(t: Texts, ratios: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
    """Each document's mean log ratio; 0 where it has no four bytes.

    With groups, ratios holds those of each group one after the other.
    """
    grams, whole = byte_grams(t, BITS)
    if group is not None:
        grams = grams + np.repeat(group.astype(np.uint32) << BITS, np.diff(t.offsets))
    return t.sums(np.where(whole, ratios[grams], 0.0)) / np.maximum(t.sums(whole), 1)


@dataclass(frozen=True)
class RatioModel:
    """Log ratio of trusted to raw share per bucket (2**BITS values), and the least mean ratio that is kept."""

    ratios: np.ndarray
    threshold: float


def best_threshold(low: np.ndarray, high: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score from which on keeping is right for the most rows; keeps all if a class is missing.

    The rows come as ascending ranges of scores, from low to high, with the
    number of good and bad ones in each.
    """
    if not good.sum() or not bad.sum():
        return -np.inf
    gain = np.cumsum(bad - good)
    at = int(np.argmax(gain))
    if gain[at] <= 0:
        return -np.inf
    return float((high[at] + low[at + 1]) / 2) if at + 1 < len(low) else np.inf


def gram_counts(rows: DataFrame, groups: int) -> np.ndarray:
    """How often each bucket occurs in the texts of each group: groups x 2**BITS; rows has text and group."""
    size = 1 << BITS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(groups * size, dtype=np.int64)
        for batch in batches:
            group = batch["group"].to_numpy()
            for row, t in texts(batch["text"]):
                grams, whole = byte_grams(t, BITS)
                own = np.repeat(group[row : row + len(t)].astype(np.int64) * size, np.diff(t.offsets))
                counts += np.bincount((own + grams)[whole], minlength=groups * size)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts[held], pa.int64())], ["cell", "n"])

    totals = rows.select("text", "group").mapInArrow(counted, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(groups * size)  # at most as many rows
    counts[totals.cell] = totals.n
    return counts.reshape(groups, size)


def fit(documents: DataFrame, labels: DataFrame, smoothing: float = 1.0, step: float = 1e-4) -> RatioModel:
    """Count the whole raw corpus and all trusted documents, the labelled ones of quality 1.

    The threshold comes from all labelled documents. Each is scored by the
    trusted counts of the half that it is not in, so that no text vouches for
    itself. Scores are counted in ranges of width step. Texts are scored where
    they lie, and labels join the scores.
    """
    half = part("doc_id", 2).alias("group")
    raw = smoothing + gram_counts(documents.withColumn("group", F.lit(0)), 1)[0]
    halves = gram_counts(training_rows(documents, labels.where("quality = 1"), "quality").select("text", half), 2)

    def log_ratios(trusted: np.ndarray) -> np.ndarray:
        return np.log((trusted + smoothing) / (trusted + smoothing).sum()) - np.log(raw / raw.sum())

    others = documents.sparkSession.sparkContext.broadcast(np.concatenate([log_ratios(halves[1]), log_ratios(halves[0])]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch["group"].to_numpy()
            found = [mean_ratios(t, others.value, group[row : row + len(t)]) for row, t in texts(batch["text"])]
            scores = pa.array(np.concatenate(found) if found else [], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    scores = documents.where("doc_id is not null").select("doc_id", "text", half).mapInArrow(scored, "doc_id long, score double")
    ranges = (
        with_label(scores, labels, "quality")
        .groupBy(F.floor(F.col("score") / step).alias("at"))
        .agg(F.min("score").alias("low"), F.max("score").alias("high"), F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
        .toPandas()
        .sort_values("at")
    )
    columns = [ranges[c].to_numpy(dtype=np.float64) for c in ("low", "high", "good", "bad")]
    return RatioModel(log_ratios(halves.sum(axis=0)), best_threshold(*columns))


def judge(documents: DataFrame, model: RatioModel, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """One row per document: doc_id, the statistics, base_failed, score (the mean log ratio) and kept.

    base_failed: fewer than min_words words, or more than max_repeat_percent of
    the words repeat in runs of eight. A null text counts as empty and fails.
    Repeated rows are judged alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [{**text_statistics(t), "score": mean_ratios(t, shared.value.ratios)} for _, t in texts(batch["text"])]
            columns = [np.concatenate([p[c] for p in parts]) if parts else [] for c in (*STATISTICS, "score")]
            arrays = [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", *STATISTICS, "score"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS) + ", score double"
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        documents.select("doc_id", "text")
        .mapInArrow(judged, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.lit(model.threshold)))
    )
