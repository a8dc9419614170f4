"""Toxicity: restore disguised words under a noisy-channel model, then score the restored text.

Writers hide words by swapping letters for look-alikes (``1d10t``), by spacing
(``i d i o t``, ``id iot``, ``i.d.i.o.t``) and by repeating letters (``idiooot``). Every
word of a text is reduced to a skeleton that such disguises leave unchanged.
Where the skeleton could be that of a known toxic word or stem, the readings of
the word form a lattice, and a Viterbi search picks the likeliest reading under
a character language model. All other words read as written.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showstats.llm.characters import END, N, SYMBOL, cells, log_probabilities
from showstats.llm.labelled import fold, training_rows
from showstats.llm.storage import stored
from showstats.llm.words import SPACE, Texts, texts

#: What a look-alike character may stand for.
READINGS = {
    "0": "o", "1": "il", "!": "il", "|": "il", "3": "e", "4": "a", "@": "a",
    "5": "s", "$": "s", "7": "t", "+": "t", "8": "b", "9": "g",
}
# Log probabilities of the channel: a look-alike in place of a letter, a look-alike meant as such,
# each needless repeat of a letter, and a separator or gap inside a word or between two words.
SWAPPED, LITERAL, REPEATED, INSIDE, BETWEEN = -1.0, -7.0, -1.5, -0.5, -1.0
SPACED_LETTERS = 3
#: Characters of a fragment, and fragments of a word, that are joined where they spell a known word.
FRAGMENT, FRAGMENTS = 4, 3

# Skeleton byte of each byte: 0 for what a skeleton leaves out. i and l share one, as 1 may be either.
_BONE = np.zeros(256, dtype=np.uint8)
_BONE[97:123] = _BONE[65:91] = np.arange(97, 123)
_BONE[[ord("l"), ord("L")]] = ord("i")
_BONE[128:] = np.arange(128, 256)
_SIGNS = np.zeros(256, dtype=bool)
for _sign, _letters in READINGS.items():
    _BONE[ord(_sign)] = ord(_letters[0])
    _SIGNS[ord(_sign)] = not _sign.isdigit()


def skeletons(t: Texts, final_signs: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First eight skeleton bytes of each word as a little-endian number, and the skeleton's length in bytes and in characters.

    Look-alike signs count only before a letter or digit; elsewhere they are
    punctuation, unless final_signs is set. Runs of one letter count once.
    """
    data = t.data
    bone = _BONE[data]
    if not final_signs:
        following = np.append(data[1:], np.uint8(32))
        bone[_SIGNS[data] & (~(_BONE[following] > 0) | _SIGNS[following])] = 0
    accented = np.flatnonzero(data == 0xC3) + 1  # upper-case letters such as É
    accented = accented[accented < len(data)]
    bone[accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E)]] += 0x20
    word = np.repeat(np.arange(len(t.start) + 1), np.diff(t.start, prepend=0, append=len(data)))
    kept = np.flatnonzero(bone)
    if len(kept):
        same = np.zeros(len(kept), dtype=bool)
        same[1:] = (bone[kept[1:]] == bone[kept[:-1]]) & (word[kept[1:]] == word[kept[:-1]]) & (bone[kept[1:]] < 128)
        kept = kept[~same]
    packed = np.append(bone[kept], np.zeros(8, dtype=np.uint8))
    start, end = np.searchsorted(kept, t.start), np.searchsorted(kept, t.end)
    heads = np.ndarray(len(packed) - 7, dtype="<u8", buffer=packed, strides=(1,))[start]
    characters = np.concatenate(([0], np.cumsum((bone[kept] & 0xC0) != 0x80)))
    return heads, end - start, characters[end] - characters[start]


def skeleton(word: str) -> bytes:
    """The skeleton (up to eight bytes) of one word."""
    _, t = next(texts(pa.array([word])))
    heads, length, _ = skeletons(t)
    return heads[:1].astype("<u8").tobytes()[: int(length[0])] if len(heads) else b""


def joined(heads: np.ndarray, length: np.ndarray, characters: np.ndarray, rows: np.ndarray, known: np.ndarray) -> list[tuple[int, int]]:
    """First and last word of each row of short fragments whose joined skeleton is a known one."""
    eight, byte = np.uint64(8), np.uint64(255)
    size = np.minimum(length, 8).astype(np.uint64)
    own = np.where(size < 8, heads & ((np.uint64(1) << (eight * (size % eight))) - np.uint64(1)), heads)
    short = (characters > 0) & (characters <= FRAGMENT)
    head, held, fits = own, size, short
    found = []
    for k in range(1, min(FRAGMENTS, len(heads))):
        head, held = head[:-1], held[:-1]
        fits = fits[:-1] & short[k:] & (rows[k:] == rows[:-k])
        last = (head >> (eight * np.maximum(held, 1) - eight)) & byte
        again = (last == (own[k:] & byte)) & (last < 128)  # a letter doubled across the gap counts once
        more = np.where(again, own[k:] >> eight, own[k:])
        head = np.where(held < 8, head | (more << (eight * (held % eight))), head)
        held = np.minimum(held + size[k:] - again, eight).astype(np.uint64)
        found += [(i, i + k) for i in np.flatnonzero(fits & np.isin(head, known))]
    return found


def restore(observed: str, model: np.ndarray) -> str:
    """The likeliest reading of a disguised word or row of spaced letters.

    model holds the log probability of each symbol after three others. The
    search keeps the best reading for each last three symbols.
    """
    seen = observed.lower()
    states = [{} for _ in range(len(seen) + 1)]
    states[0][(END, END, END)] = (0.0, "")

    def move(state: tuple, at: tuple[float, str], to: int, text: str, cost: float) -> None:
        total = at[0] + cost
        for letter in text:
            code = END if letter == " " else int(SYMBOL[ord(letter)]) if ord(letter) < 128 else 30
            total += model[((state[0] * N + state[1]) * N + state[2]) * N + code]
            state = (*state[1:], code)
        if total > states[to].get(state, (-np.inf,))[0]:
            states[to][state] = (total, at[1] + text)

    for i, c in enumerate(seen):
        run = next((k for k in range(i, len(seen)) if seen[k] != c), len(seen)) - i
        for state, at in list(states[i].items()):
            if c in READINGS:
                move(state, at, i + 1, c, LITERAL)
                for letter in READINGS[c]:
                    move(state, at, i + 1, letter, SWAPPED)
            elif c.isalpha():
                move(state, at, i + 1, c, 0.0)
            elif not c.isalnum():
                move(state, at, i + 1, "", INSIDE)
                move(state, at, i + 1, " ", BETWEEN)
            else:
                move(state, at, i + 1, c, 0.0)
            if run > 1 and c.isalpha():
                move(state, at, i + run, c, REPEATED)
    ends = [(move_end[0] + model[((s[0] * N + s[1]) * N + s[2]) * N + END], move_end[1]) for s, move_end in states[-1].items()]
    return max(ends)[1] if ends else seen


@dataclass
class ToxicityModel:
    """Share of toxic documents among those with each word or stem (``stem-``), the share without any, and the character model."""

    shares: dict[str, float]
    rest: float
    characters: np.ndarray
    heads: dict[int, np.ndarray] = field(default_factory=dict)
    whole: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.uint64))

    def __post_init__(self) -> None:
        bones = {skeleton(w.rstrip("-")) for w in self.shares} - {b""}
        for size in {len(b) for b in bones}:
            self.heads[size] = np.array([int.from_bytes(b, "little") for b in bones if len(b) == size], dtype=np.uint64)
        self.whole = np.array([int.from_bytes(skeleton(w), "little") for w in self.shares if not w.endswith("-")], dtype=np.uint64)
        self.read = functools.lru_cache(1 << 16)(self._read)

    def __reduce__(self):
        return ToxicityModel, (self.shares, self.rest, self.characters)

    def _read(self, observed: str) -> float:
        """The largest share among the words and stems of the restored text."""
        most = 0.0
        for word in restore(observed, self.characters).split():
            word = "".join(c for c in word if c.isalpha())
            found = [self.shares.get(word, 0.0), *(self.shares.get(word[:k] + "-", 0.0) for k in STEMS if len(word) > k)]
            most = max(most, *found)
        return most

    def scores(self, t: Texts) -> np.ndarray:
        """Each text's largest share, or the share without any toxic word."""
        out = np.full(len(t), self.rest)
        rows = t.word_rows()
        hit = np.zeros(len(rows), dtype=bool)
        split: set[tuple[int, int]] = set()
        for final_signs in (True, False):
            heads, length, characters = skeletons(t, final_signs)
            for size, known in self.heads.items():
                hit |= (length >= size) & np.isin(heads & np.uint64((1 << 8 * size) - 1), known)
            split.update(joined(heads, length, characters, rows, self.whole))
        for a, b in split:
            word = b"".join(t.data[t.start[i] : t.end[i]].tobytes() for i in range(a, b + 1))
            out[rows[a]] = max(out[rows[a]], self.read(word.decode("utf-8", "ignore")))
        spans = [(rows[i], t.start[i], t.end[i]) for i in np.flatnonzero(hit)]
        lone = np.concatenate(([False], (characters == 1), [False]))
        edges = np.flatnonzero(lone[1:] != lone[:-1])
        for a, b in zip(edges[::2], edges[1::2]):  # runs of single letters
            for row in np.unique(rows[a:b]) if b - a >= SPACED_LETTERS else ():
                own = np.flatnonzero(rows[a:b] == row) + a
                for at in range(0, len(own), 64):
                    part = own[at : at + 96]
                    spans.append((row, t.start[part[0]], t.end[part[-1]]))
        for row, a, b in spans:
            for at in range(a, b, 4096):
                found = self.read(t.data[at : min(at + 4200, b)].tobytes().decode("utf-8", "ignore"))
                out[row] = max(out[row], found)
        return out


#: Lengths of the stems that are tried besides whole words.
STEMS = range(4, 8)


def select_words(holds: np.ndarray, toxic: np.ndarray, n: np.ndarray, penalty: float = 2.0, rounds: int = 300) -> np.ndarray:
    """Which columns a logistic model with non-negative weights and an L1 penalty keeps.

    holds: for each kind of document and candidate whether it occurs; toxic: the
    kind's label; n: its number of documents. Words that merely accompany toxic
    ones get no weight, since those already explain the label.
    """
    total, hits = n.sum(), (n * toxic).sum()
    x = np.column_stack((holds, np.ones(len(n), dtype=holds.dtype)))
    rate = total / (0.25 * np.linalg.eigvalsh((x.T * n) @ x)[-1])
    cut = np.append(np.full(holds.shape[1], penalty / total * rate), 0.0)
    w = ahead = np.append(np.zeros(holds.shape[1]), np.log((hits + 1) / (total - hits + 1)))
    pace = 1.0
    for _ in range(rounds):
        step = ahead - rate * (x.T @ (n * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - toxic)) / total) - cut
        step[:-1] = np.maximum(step[:-1], 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        w, ahead, pace = step, step + (pace - 1) / faster * (step - w), faster
    return w[:-1] > 0.05


def _terms() -> Column:
    """The distinct words of a text column, and their stems."""
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+")

    def longer(k: int) -> Column:
        return F.filter(words, lambda w: F.length(w) > k)

    def stems(k: int) -> Column:
        return F.transform(longer(k), lambda w: F.concat(F.substring(w, 1, k), F.lit("-")))

    return F.array_distinct(F.concat(longer(2), *map(stems, STEMS)))


def fit(
    documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
    candidates: int = 600, min_documents: int = 3, min_share: float = 0.9,
) -> ToxicityModel:
    """Learn labels.toxic from all labelled documents outside the held-out fold.

    A candidate occurs in at least min_documents toxic documents, which are at
    least min_share of all that hold it.
    """
    # The words of a document that stands in several rows count once.
    once = F.row_number().over(Window.partitionBy("doc_id", "label").orderBy("text")) == 1
    rows = training_rows(documents, labels, "toxic", folds, held_out).withColumn("once", once)
    rows = stored(documents.sparkSession, rows, "toxicity-rows")
    counts = rows.where("once").select("label", F.explode(_terms()).alias("word")).groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    likely = (
        counts.where((F.col("toxic") >= min_documents) & (F.col("toxic") >= min_share * F.col("n")))
        .orderBy(F.desc(F.col("toxic") * F.col("toxic") / F.col("n")), "word")
        .limit(candidates)
        .toPandas()
    )
    return ToxicityModel(*_chosen(rows, likely), _character_model(documents))


def _chosen(rows: DataFrame, likely) -> tuple[dict[str, float], float]:
    """Toxic share of each selected word, and of the documents that hold none.

    Documents with the same label and candidates count as one kind.
    """
    place = {w: i for i, w in enumerate(likely.word)}
    known = F.array(*map(F.lit, place)) if place else F.array().cast("array<string>")
    held = F.when(F.col("once"), F.sort_array(F.array_intersect(_terms(), known))).otherwise(F.array().cast("array<string>"))
    kinds = rows.groupBy("label", held.alias("words")).count().toPandas()
    holds = np.zeros((len(kinds), len(place)), dtype=np.float32)
    for i, found in enumerate(kinds.words):
        holds[i, [place[w] for w in found]] = 1
    toxic, n = kinds.label.to_numpy(dtype=np.float64), kinds["count"].to_numpy(dtype=np.float64)
    kept = select_words(holds, toxic, n) if place else np.zeros(0, dtype=bool)
    without = holds[:, kept].sum(axis=1) == 0
    shares = {w: t / (c + 0.5) for (w, t, c), k in zip(likely.itertuples(index=False), kept) if k}
    return shares, float(((n * toxic)[without].sum() + 0.5) / (n[without].sum() + 1))


def _character_model(documents: DataFrame) -> np.ndarray:
    """How likely characters follow others in all documents, labelled or not."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N**4, dtype=np.int64)
        for batch in batches:
            for _, t in texts(batch["text"]):
                counts += np.bincount(cells(t)[0], minlength=N**4)
        cell = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), pa.array(counts[cell], pa.int64())], ["cell", "n"])

    found = documents.select("text").mapInArrow(counted, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(N**4)
    counts[found.cell] = found.n
    return log_probabilities(counts)


def toxic_share(model: ToxicityModel, spark: SparkSession):
    """A column function: the score of a text column, 0 to 1, higher is more toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        found = [shared.value.scores(t) for _, t in texts(column)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return scored


def score(documents: DataFrame, model: ToxicityModel, folds: int = 3, held_out: int = 1, threshold: float = 0.7) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (score >= threshold).

    A null text counts as empty and gets the share of toxic documents without a
    toxic word. Repeated rows are scored alike; a row without an id is not held
    out.
    """
    return documents.select(
        "doc_id",
        F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
        toxic_share(model, documents.sparkSession)("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    return documents.where(toxic_share(model, documents.sparkSession)("text") < threshold)
