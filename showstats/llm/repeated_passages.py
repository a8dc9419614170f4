"""Remove passages that repeat across documents, by hashing lines and their sentences.

A unit is a line, or a sentence within one. Units are normalised (A-Z in lower
case, white space and edge punctuation aside) and hashed to 128 bits. Of each
digest the earliest occurrence stays. Later ones go where they form a run of
enough words or make up a whole line. Very short lines, and short sentences
within other text, recur by chance and are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showstats.llm.storage import stored
from showstats.llm.words import LOWER, SPACE, Texts, hash_spans, mix, texts

#: Characters that end a sentence where white space follows.
STOPS = np.isin(np.arange(256), np.frombuffer(b".!?", dtype=np.uint8))
#: ASCII punctuation and white space.
MARKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _without_edges(t: Texts, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte ranges without punctuation at their edges, typographic quotes and dashes included.

    Ranges of nothing but punctuation stay as they are.
    """
    marks = MARKS[t.data]
    for lead, second, size in ((0xE2, (0x80,), 3), (0xC2, (0xAB, 0xBB), 2)):  # U+2000 to U+203F, « and »
        found = np.flatnonzero(t.data[: 1 - size] == lead)
        found = found[np.isin(t.data[found + 1], second)]
        for k in range(size):
            marks[found + k] = True
    inner = np.flatnonzero(~marks)
    first, last = np.searchsorted(inner, start), np.searchsorted(inner, end)
    some = last > first
    start, end = start.copy(), end.copy()
    start[some], end[some] = inner[first[some]], inner[last[some] - 1] + 1
    return start, end


def units(t: Texts) -> dict[str, np.ndarray]:
    """The units with a word of all documents: row, byte range, words, and two 64-bit digests of the words.

    line holds the number of words of the whole line at its first unit, and 0 at the others.
    """
    ends_sentence = np.zeros(len(t.data), dtype=bool)
    if len(t.data):
        ends_sentence[1:] = STOPS[t.data[:-1]] & SPACE[t.data[1:]]
    start, end, rows = t.pieces(np.flatnonzero(ends_sentence | (t.data == 10)))
    first, last = np.searchsorted(t.start, start), np.searchsorted(t.start, end)
    filled = last > first
    first, last, rows = first[filled], last[filled], rows[filled]
    size = last - first
    start, end = _without_edges(t, t.start[first], t.end[last - 1])
    head, tail = np.searchsorted(t.end, start, side="right"), np.searchsorted(t.start, end)
    word_start, word_end = t.start.copy(), t.end.copy()
    word_start[head], word_end[tail - 1] = start, end
    hashes = hash_spans(t.data, word_start, word_end, LOWER)
    place = np.arange(len(hashes)) - np.repeat(head, size)
    inside = (place >= 0) & (place < np.repeat(tail - head, size))
    digests = []
    for salt in (1, 2):
        terms = mix(hashes ^ mix(place.astype(np.uint64) * np.uint64(2) + np.uint64(salt))) * inside
        digests.append(np.add.reduceat(terms, first) if len(first) else np.empty(0, dtype=np.uint64))
    opens = np.ones(len(first), dtype=bool)
    number = np.searchsorted(np.flatnonzero(t.data == 10), t.start[first])
    opens[1:] = (number[1:] != number[:-1]) | (rows[1:] != rows[:-1])
    line = np.zeros(len(first), dtype=np.int64)
    line[opens] = np.add.reduceat(size, np.flatnonzero(opens)) if len(first) else 0
    return {"row": rows, "start": t.start[first], "end": t.end[last - 1], "words": size, "line": line, "low": digests[0], "high": digests[1]}


def _units_of(documents: DataFrame) -> DataFrame:
    """One row per unit; place is its number in the document, start and end count characters of the text."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, t in texts(batch["text"]):
                u = units(t)
                characters = np.concatenate(([0], np.cumsum((t.data & 0xC0) != 0x80)))
                before = characters[t.offsets[u["row"]]]
                place = np.arange(len(u["row"])) - np.searchsorted(u["row"], u["row"])
                key = [batch[c].take(pa.array(row + u["row"])) for c in ("doc_id", "version")]
                columns = [place, u["low"].view(np.int64), u["high"].view(np.int64), characters[u["start"]] - before, characters[u["end"]] - before, u["words"], u["line"]]
                names = ["doc_id", "version", "place", "low", "high", "start", "end", "words", "line"]
                yield pa.RecordBatch.from_arrays(key + [pa.array(c.astype(np.int64)) for c in columns], names)

    names = ("doc_id", "version", "place", "low", "high", "start", "end", "words", "line")
    schema = ", ".join(f"`{c}` long" for c in names)
    return documents.select("doc_id", _version(), "text").mapInArrow(found, schema)


def _version() -> Column:
    """Tells apart different texts with one doc_id."""
    return F.xxhash64("text").alias("version")


def repeated_passages(documents: DataFrame, min_words: int = 8, min_line: int = 3) -> DataFrame:
    """One row per removed passage: doc_id, start, end, words, first_doc_id and version.

    start and end are character offsets in the original text. first_doc_id holds
    the earliest occurrence (by doc_id, nulls last, then place in the text) of
    the passage's first unit, which stays. A passage is a run of units that each
    occurred before, and that together hold at least min_words words or a whole
    line of at least min_line words. Where a passage starts or ends inside a
    sentence, that sentence stays.

    Null and empty texts have no units. Identical rows with the same doc_id
    count as one document; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    found = _units_of(documents)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version", "place")
    seen = found.groupBy("low", "high").agg(F.min(rank).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Stored, so that the join below has an exchange of its own, whose hot digests Spark can split.
    seen = stored(spark, seen, "repeated-units")
    later = found.join(seen, ["low", "high"]).where(rank > F.col("earliest"))
    later = stored(
        spark, later.select("doc_id", "version", "place", "start", "end", "words", "line", F.col("earliest.doc_id").alias("first_doc_id")), "repeats"
    )
    return _runs(later, min_words, min_line)


def _runs(later: DataFrame, min_words: int, min_line: int) -> DataFrame:
    """Join neighbouring units of each document, in one small list per document."""
    unit = F.struct("place", "start", "end", "words", "line", "first_doc_id")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, version, held in zip(*(batch[c].to_pylist() for c in ("doc_id", "version", "units"))):
                run = None
                for u in held:
                    if run and u["place"] == run["place"]:
                        continue  # of an identical row
                    if not run or u["place"] > run["place"] + 1:
                        if run:
                            out.append((doc_id, version, run))
                        run = u | {"words": 0, "line_end": 0, "longest": 0}
                    if u["line"]:
                        run |= {"line": u["line"], "line_end": run["words"] + u["line"]}
                    run |= {"place": u["place"], "end": u["end"], "words": run["words"] + u["words"]}
                    if run["words"] == run["line_end"]:
                        run["longest"] = max(run["longest"], run["line"])
                out.append((doc_id, version, run))
            kept = [(d, r["start"], r["end"], r["words"], r["first_doc_id"], v) for d, v, r in out if r["words"] >= min_words or r["longest"] >= min_line]
            columns = zip(*kept) if kept else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end", "words", "first_doc_id", "version"])

    schema = "doc_id long, start long, `end` long, words long, first_doc_id long, version long"
    return later.groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(unit)).alias("units")).mapInArrow(joined, schema)


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """documents with the passages cut out of text, and n_chars (if there is one) counted anew."""
    spans = passages.groupBy(F.col("doc_id").alias("__doc_id"), F.col("version").alias("__version")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("__cut")
    )

    @F.arrow_udf("string")
    def cut(column: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, held in zip(column.to_pylist(), spans.to_pylist()):
            if held:
                edges = [0, *(x for s in held for x in (s["start"], s["end"])), len(text)]
                text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append(text)
        return pa.array(out, pa.string())

    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.xxhash64("text") == F.col("__version"))
    changed = documents.join(spans, same, "left").withColumn("__new", F.when(F.col("__cut").isNull(), F.col("text")).otherwise(cut("text", "__cut")))
    columns = {"text": F.col("__new")}
    if "n_chars" in documents.columns:
        columns["n_chars"] = F.when(F.col("__cut").isNull(), F.col("n_chars")).otherwise(F.length("__new"))
    return changed.select(*(columns[c].alias(c) if c in columns else c for c in documents.columns))
