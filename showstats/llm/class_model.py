"""Language-model scores from word classes.

Exchange clustering sorts words into classes so that the class of one word says
most about the class of the next. A text's probability is the product of class
transitions and of each word's share in its class.

The most frequent words are clustered by exchange, together with all rarer
words by their last two bytes. Each further frequent word then moves to the
class that its own neighbours make likeliest. Only the rarest words keep the
class of their ending.

Counts cover the whole training corpus and stay distributed. Only tables of
fixed size leave the cluster: pair counts of the clustered units, and counts
and classes of a bounded number of frequent words. Counts of all other words
are joined to the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showstats.llm.labelled import fold
from showstats.llm.storage import stored
from showstats.llm.words import LOWER, Texts, texts

#: Units of the clustering: frequent words, endings of rarer words, and the text's end.
TOP, ENDINGS = 700, 127
UNITS = TOP + ENDINGS + 1
END_UNIT = UNITS - 1
SMOOTHING = 0.1
#: How much likelier (log) another class must make a word than the class of its ending.
DOUBT = 3.0


def endings(t: Texts) -> np.ndarray:
    """A bucket for each word's last two bytes, without case."""
    last = LOWER[t.data[t.end - 1]]
    before = np.where(t.end - t.start > 1, LOWER[t.data[np.maximum(t.end - 2, 0)]], np.uint64(0))
    return ((last * np.uint64(3) + before) >> np.uint64(33)).astype(np.int64) % ENDINGS


def word_counts(documents: DataFrame, batch_words: int = 400_000) -> DataFrame:
    """word (64-bit hash), ending and n of every word of the texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            words, ending, n = (np.concatenate(x) for x in zip(*held))
            found, first, place = np.unique(words, return_index=True, return_inverse=True)
            return found, ending[first], np.bincount(place, weights=n).astype(np.int64)

        def rows(words: np.ndarray, ending: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            for a in range(0, len(words), 50_000):
                arrays = [pa.array(words[a : a + 50_000].view(np.int64)), pa.array(ending[a : a + 50_000], pa.int32()), pa.array(n[a : a + 50_000])]
                yield pa.RecordBatch.from_arrays(arrays, ["word", "ending", "n"])

        for batch in batches:
            for _, t in texts(batch["text"]):
                found, first, n = np.unique(t.word_hashes(), return_index=True, return_counts=True)
                held.append((found, endings(t)[first], n))
                if sum(len(h[0]) for h in held) > 2 * batch_words:
                    held = [merged()]
                    if len(held[0][0]) > batch_words:
                        yield from rows(*held.pop())
        if held:
            yield from rows(*merged())

    return documents.select("text").mapInArrow(counted, "word long, ending int, n long").groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n")
    )


def exchange_clusters(counts: np.ndarray, classes: int, rounds: int = 8) -> np.ndarray:
    """Class of each unit, from the counts of unit pairs (first, second).

    Units start in turn by frequency. Each then moves to the class that raises
    the bigram log likelihood most, until a round moves none.
    """
    size = len(counts)
    order = np.argsort(-(counts.sum(axis=0) + counts.sum(axis=1)), kind="stable")
    found = np.empty(size, dtype=np.int64)
    found[order] = np.arange(size) % classes
    member = np.eye(classes)[found]
    pairs = member.T @ counts @ member

    def info(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(rounds):
        moved = 0
        for u in order:
            out, into, own = counts[u] @ member, member.T @ counts[:, u], counts[u, u]
            if not out.any() and not into.any():
                continue
            was = found[u]
            out[was] -= own
            into[was] -= own
            pairs[was] -= out
            pairs[:, was] -= into
            pairs[was, was] -= own
            left, right = pairs.sum(axis=1), pairs.sum(axis=0)
            gain = (info(pairs + out) - info(pairs)).sum(axis=1) + (info(pairs + into[:, None]) - info(pairs)).sum(axis=0)
            both = pairs.diagonal()
            gain += info(both + out + into + own) - info(both + out) - info(both + into) + info(both)
            gain -= info(left + out.sum() + own) - info(left) + info(right + into.sum() + own) - info(right)
            # Neighbours' own totals change alike wherever the unit goes, but for its new class.
            best = int(np.argmax(gain)) if gain.max() > gain[was] + 1e-9 else int(was)
            pairs[best] += out
            pairs[:, best] += into
            pairs[best, best] += own
            if best != was:
                member[u, was], member[u, best], found[u] = 0, 1, best
                moved += 1
        if not moved:
            break
    return found


@dataclass(frozen=True)
class Frequent:
    """The most frequent words, as ascending hashes, with their counts, and a label for every token.

    label belongs to words and is -1 where the word's ending decides; by_ending
    holds the labels of endings, and end that of a text's end.
    """

    words: np.ndarray
    n: np.ndarray
    label: np.ndarray
    by_ending: np.ndarray
    end: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash in words, and whether it is there."""
        if not len(self.words):
            return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def labels(self, t: Texts, at: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Labels of all tokens with each text's end, the label before each (an end at a text's start), and the text."""
        found = self.by_ending[endings(t)]
        own = known.copy()
        own[known] = self.label[at[known]] >= 0
        found[own] = self.label[at[own]]
        row = np.repeat(np.arange(len(t)), t.n_words + 1)
        label = np.full(len(row), self.end)
        label[np.arange(len(found)) + t.word_rows()] = found
        return label, np.concatenate(([self.end], label[:-1])), row


def _pair_counts(training: DataFrame, frequent, size: int) -> np.ndarray:
    """How often each label (below size) follows each other one: a table of size x size."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f, counts = frequent.value, np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for _, t in texts(batch["text"]):
                label, before, _ = f.labels(t, *f.find(t.word_hashes()))
                found, n = np.unique(before * size + label, return_counts=True)
                counts[found] += n
        held = np.flatnonzero(counts)
        for a in range(0, len(held), 50_000):
            part = held[a : a + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(counts[part])], ["pair", "n"])

    found = training.select("text").mapInArrow(counted, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size * size)
    counts[found.pair] = found.n  # at most size**2 rows
    return counts.reshape(size, size)


def transitions(pairs: np.ndarray) -> np.ndarray:
    """log10 probability of a class after another, from the counts of class pairs."""
    share = (pairs.sum(axis=0) + SMOOTHING) / (pairs.sum() + SMOOTHING * len(pairs))
    kinds_after = (pairs > 0).sum(axis=1, keepdims=True) + 1
    return np.log10((pairs + kinds_after * share) / (pairs.sum(axis=1, keepdims=True) + kinds_after))


def likeliest_classes(before: np.ndarray, after: np.ndarray, usual: np.ndarray, follows: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The class of each word (row) that makes its neighbours likeliest.

    before and after count the classes next to the word, follows and totals are
    the log10 transitions and class sizes. A word leaves its usual class only for
    one that is clearly likelier.
    """
    likely = before @ follows + after @ follows.T - before.sum(axis=1, keepdims=True) * totals
    likely[np.arange(len(usual)), usual] += DOUBT / np.log(10)
    return likely.argmax(axis=1)


def _learned_classes(training: DataFrame, frequent, open_: np.ndarray, follows: np.ndarray, totals: np.ndarray, usual: np.ndarray) -> DataFrame:
    """place (in the frequent words) and class of each word that open_ marks, from the classes next to it in all texts."""
    classes = len(totals)
    sides = 2 * classes

    def counted(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
        f, held, size = frequent.value, [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            keys, n = (np.concatenate(x) for x in zip(*held))
            found, place = np.unique(keys, return_inverse=True)
            n = np.bincount(place, weights=n).astype(np.int64)
            for a in range(0, len(found), 50_000):
                word, side = np.divmod(found[a : a + 50_000], sides)
                yield pa.RecordBatch.from_arrays([pa.array(word, pa.int32()), pa.array(side, pa.int32()), pa.array(n[a : a + 50_000])], ["place", "side", "n"])

        for batch in batches:
            for _, t in texts(batch["text"]):
                at, known = f.find(t.word_hashes())
                label, before, _ = f.labels(t, at, known)
                known[known] = open_[at[known]]
                token = (np.arange(len(at)) + t.word_rows())[known]
                keys = np.concatenate((at[known] * sides + before[token], at[known] * sides + classes + label[token + 1]))
                held.append(np.unique(keys, return_counts=True))
                size += len(held[-1][0])
                if size > most:
                    yield from rows()
                    held, size = [], 0
        if held:
            yield from rows()

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 1000):
                part = batch.slice(a, 1000)
                near, place = part["near"], part["place"].to_numpy()
                pairs = near.flatten()
                word = np.repeat(np.arange(len(part)), near.value_lengths().to_numpy())
                counts = np.zeros((len(part), sides))
                counts[word, pairs.field("side").to_numpy()] = pairs.field("n").to_numpy()
                found = likeliest_classes(counts[:, :classes], counts[:, classes:], usual[place], follows, totals)
                yield pa.RecordBatch.from_arrays([part["place"], pa.array(found, pa.int32())], ["place", "class"])

    near = training.select("text").mapInArrow(counted, "place int, side int, n long").groupBy("place", "side").agg(F.sum("n").alias("n"))
    # At most two entries per class and word.
    return near.groupBy("place").agg(F.collect_list(F.struct("side", "n")).alias("near")).mapInArrow(chosen, "place int, class int")


def _most_frequent(counts: DataFrame, most: int):
    """The words from some count on, at most `most` of them.

    The count is read off a histogram of at most 64 * 32 steps, so that only the
    chosen words reach the driver.
    """
    step = F.floor(F.log2("n") * 32)
    total, least = 0, None
    for at, n in sorted(counts.groupBy(step).count().collect(), reverse=True):
        total += n
        if total > most:
            break
        least = at
    return counts.where(step >= least if least is not None else F.lit(False)).toPandas()


def score(
    documents: DataFrame, folds: int = 10, held_out: int = 0, classes: int = 64, frequent_words: int = 1 << 18
) -> DataFrame:
    """One row per document, scored by a model of all documents outside the held-out fold.

    Tokens are the text's words with A-Z in lower case, then one end. Returns
    doc_id, held_out, n_tokens, n_known (tokens that the training texts hold),
    train_tokens, base_score (log10 probability by smoothed word counts alone),
    score (log10 probability by the class model) and perplexity per token.

    A null text counts as empty: one end. A row without an id is held out from
    training but not marked so. Repeated rows are scored alike and each counts.
    """
    spark: SparkSession = documents.sparkSession
    held = fold("doc_id", folds) == held_out
    training = documents.where(~held).select("text")
    counts = stored(spark, word_counts(training), "word-counts")
    ends = training.count()
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, v = total + ends, kinds + (ends > 0)

    top = _most_frequent(counts, frequent_words).sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    top["unit"] = np.where(np.arange(len(top)) < TOP, np.arange(len(top)), -1)
    top["word"] = top.word.to_numpy(dtype=np.int64).view(np.uint64)
    top = top.sort_values("word")
    n_top, ending, unit = (top[c].to_numpy(dtype=np.int64) for c in ("n", "ending", "unit"))
    rest = np.zeros((2, ENDINGS))  # tokens and distinct words of each ending beyond the frequent words
    for at, *both in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        rest[:, at] = both
    rest -= [np.bincount(ending, weights=n_top, minlength=ENDINGS), np.bincount(ending, minlength=ENDINGS)]
    share = spark.sparkContext.broadcast

    def class_sizes(label: np.ndarray, by_ending: np.ndarray, end: int) -> np.ndarray:
        """log10 of each class's tokens, smoothed for each of its words."""
        size = np.bincount(label, weights=n_top + SMOOTHING, minlength=classes) + SMOOTHING
        size += np.bincount(by_ending, weights=rest[0] + SMOOTHING * rest[1], minlength=classes)
        size[end] += ends + SMOOTHING
        return np.log10(size)

    units = Frequent(top.word.to_numpy(), n_top, unit, TOP + np.arange(ENDINGS), END_UNIT)
    pairs = _pair_counts(training, share(units), UNITS)
    of = exchange_clusters(pairs, classes)
    by_ending, end_class, member = of[TOP : TOP + ENDINGS], int(of[END_UNIT]), np.eye(classes)[of]
    label = np.where(unit >= 0, of[unit], by_ending[ending])
    first = share(replace(units, label=label, by_ending=by_ending, end=end_class))
    follows = transitions(member.T @ pairs @ member)
    learned = _learned_classes(training, first, unit < 0, follows, class_sizes(label, by_ending, end_class), label).toPandas()
    label = label.copy()
    label[learned.place] = learned["class"]
    frequent = share(replace(first.value, label=label))
    follows = transitions(_pair_counts(training, frequent, classes))
    totals = class_sizes(label, by_ending, end_class)
    complete = len(top) == kinds

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = frequent.value
        logs = np.log10(f.n + SMOOTHING)
        end = np.log10(ends + SMOOTHING)
        for batch in batches:
            for first, t in texts(batch["text"]):
                hashes, rows = t.word_hashes(), t.word_rows()
                at, known = f.find(hashes)
                label, before, row = f.labels(t, at, known)
                classes_ = np.bincount(row, weights=follows[before, label] - totals[label], minlength=len(t))
                counts_ = end + np.bincount(rows[known], weights=logs[at[known]], minlength=len(t))
                n_known = np.bincount(rows[known], minlength=len(t)) + (ends > 0)
                rest = np.concatenate(([0], np.cumsum(np.bincount(rows[~known], minlength=len(t)))))
                rare = pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(hashes[~known].view(np.int64)))
                arrays = [batch["doc_id"].slice(first, len(t)), pa.array(t.n_words + 1), pa.array(n_known), pa.array(classes_), pa.array(counts_), rare]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_tokens", "known", "classes", "counts", "rare"])

    schema = "doc_id long, n_tokens long, known long, classes double, counts double, rare array<long>"
    # Stored with a row number, which then no longer changes: doc_id may be null or repeat.
    rows = documents.select("doc_id", "text").mapInArrow(scored, schema).withColumn("row", F.monotonically_increasing_id())
    rows = stored(spark, rows, "text-scores")
    unseen = float(np.log10(SMOOTHING))
    if complete:
        joined = rows.withColumns({"rare_counts": F.size("rare") * F.lit(unseen), "rare_known": F.lit(0)})
    else:
        known_rare = counts.select("word", F.log10(F.col("n") + SMOOTHING).alias("log"))
        rare = (
            rows.select("row", F.explode("rare").alias("word"))
            .join(known_rare, "word", "left")
            .groupBy("row")
            .agg(F.sum(F.coalesce("log", F.lit(unseen))).alias("rare_counts"), F.count("log").alias("rare_known"))
        )
        joined = rows.join(rare, "row", "left").fillna(0, ["rare_counts", "rare_known"])
    words_log = F.col("counts") + F.col("rare_counts")
    per_token = float(np.log10(n + SMOOTHING * (v + 1)))
    return joined.select(
        "doc_id",
        F.coalesce(held, F.lit(False)).alias("held_out"),
        "n_tokens",
        (F.col("known") + F.col("rare_known")).cast("long").alias("n_known"),
        F.lit(int(n)).cast("long").alias("train_tokens"),
        (words_log - F.col("n_tokens") * per_token).alias("base_score"),
        (words_log + F.col("classes")).alias("score"),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
