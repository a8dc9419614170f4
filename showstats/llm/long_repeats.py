"""Long byte strings that occur more than once in a corpus, wherever they stand.

A window is a string of the given size at any byte of any text. Windows that are
equal hold the same smallest gram (a run of GRAM bytes, by hash), so the corpus is
dealt out by that gram: neighbouring windows with one smallest gram form a stretch,
and equal windows always lie in stretches of the same gram.

Stretches that are copies of each other repeat as a whole. Where a gram has several
different stretches, a run-length index gives each window's longest match, and the
windows that match in full repeat. The index leaves out windows whose middle no other
stretch of the gram holds, as they can't match. A gram with very many different
stretches, such as one in a passage that a third of all texts quote, is first cut
into narrower stretches and dealt out again by all bytes that their windows share,
until each share is small or its stretches are equal. So no task holds more than a
bounded group, and nothing is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showstats.llm.run_index import RunIndex
from showstats.llm.storage import stored
from showstats.llm.words import BYTES, buffers, hash_spans, mix, slices

GRAM = 32
SLICE = 1 << 20
#: Different stretches of one gram that an index takes at once; beyond, they are cut narrower.
CROWD = 2000
#: Bytes of stretches in one index, apart from its last group.
INDEXED = 1 << 21
#: Windows in the narrower stretches, round by round; those that fit into half a window are used.
WIDTHS = (128, 32, 8, 2, 1)
#: Windows whose shared bytes are looked up at once, before an index takes them; no more than GRAM, so that there are such bytes.
PART = GRAM
_PLACE = np.uint64((1 << 31) - 1)

_DOCUMENT = ["low", "high"]
_STRETCH = "low long, high long, start int, n int, lead int, key long, content long"


def grams(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each byte on."""
    value = np.ndarray(len(data) - 7, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,)) * BYTES[1]
    value ^= value >> np.uint64(32)
    for size in (8, 16):
        value = value[:-size] * BYTES[size] + value[size:]
        value ^= value >> np.uint64(29)
    return value * BYTES[3]


def stretches(data: np.ndarray, offsets: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Runs of n windows with the same smallest gram; lead is that gram's distance from the first window's start."""
    span = size - GRAM + 1
    if len(data) < size:
        none = np.empty(0, dtype=np.int64)
        return {"start": none, "n": none, "lead": none, "key": none.astype(np.uint64), "content": none.astype(np.uint64)}
    gram = grams(data)
    # The leftmost of equal grams counts: the place breaks ties.
    ranked = (gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64)
    blocks = np.full(-(-len(gram) // span) * span, np.iinfo(np.uint64).max)
    blocks[: len(gram)] = ranked
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(data) - size + 1
    smallest = (np.minimum(behind[:count], ahead[span - 1 : span - 1 + count]) & _PLACE).astype(np.int64)
    first = offsets[:-1][np.diff(offsets) >= size]
    start = np.union1d(np.flatnonzero(smallest[1:] != smallest[:-1]) + 1, first)
    row = np.searchsorted(offsets, start, side="right") - 1
    end = np.minimum(np.append(start[1:], count), offsets[row + 1] - size + 1)
    start, end = start[end > start], end[end > start]
    at = smallest[start]
    content = hash_spans(data, start, end - 1 + size, BYTES)
    return {"start": start, "n": end - start, "lead": at - start, "key": mix(gram[at]), "content": content}


def _stretches(documents: DataFrame, size: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch["text"], SLICE):
                x = stretches(data, offsets, size)
                of = np.searchsorted(offsets, x["start"], side="right") - 1
                ids = pa.array(of + row)
                numbers = [pa.array((v - offsets[of] if k == "start" else v).astype(np.int32)) for k, v in list(x.items())[:3]]
                hashes = [pa.array(x[k].view(np.int64)) for k in ("key", "content")]
                yield pa.RecordBatch.from_arrays([*(batch[c].take(ids) for c in _DOCUMENT), *numbers, *hashes],
                                                 [*_DOCUMENT, "start", "n", "lead", "key", "content"])

    return documents.mapInArrow(found, _STRETCH)


def _settled(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Stretches that repeat as a whole, and one of each kind where a key has several kinds."""
    spark = rows.sparkSession
    rows = stored(spark, rows, name)
    own = [c for c in rows.columns if c not in ("key", "content")]
    kinds = rows.groupBy("key", "content").agg(F.count("*").alias("copies"), F.min(F.struct(*own)).alias("first"))
    keys = kinds.groupBy("key").agg(F.sum("copies").alias("total"), F.count("*").alias("kinds")).where("total > 1")
    kinds = stored(spark, kinds.join(keys.drop("total"), "key"), f"{name}-kinds")
    copied = kinds.where("copies > 1").select("key", "content")
    repeated = rows.join(copied, ["key", "content"], "left_semi").select(*_DOCUMENT, "start", "n")
    return repeated, kinds.where("kinds > 1").select("key", "kinds", "first.*")


def _with_bytes(open_: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """Add the bytes of each stretch."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["places"]
            held = places.flatten()
            row = np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy()))
            start, n = held.field("start").to_numpy(), held.field("n").to_numpy()
            texts = [x.as_buffer() for x in batch["text"]]
            parts = pa.array([texts[i][a : a + k - 1 + size].to_pybytes() for i, a, k in zip(row.tolist(), start.tolist(), n.tolist())], pa.binary())
            ids = pa.array(row)
            names = ["key", "kinds", "start", "n", "lead"]
            yield pa.RecordBatch.from_arrays([*(batch[c].take(ids) for c in _DOCUMENT), *(held.field(c) for c in names), parts],
                                             [*_DOCUMENT, *names, "bytes"])

    places = open_.groupBy(*_DOCUMENT).agg(F.collect_list(F.struct("key", "kinds", "start", "n", "lead")).alias("places"))
    schema = "low long, high long, key long, kinds long, start int, n int, lead int, bytes binary"
    return places.join(documents, _DOCUMENT).select(*_DOCUMENT, "places", "text").mapInArrow(cut, schema)


def _parts(lead: np.ndarray, n: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Cut stretches into parts of at most width windows, at the same places around the gram in all stretches.

    A window's distance from its smallest gram is the same in all equal windows, so
    equal windows lie in parts of the same number. Returns each part's stretch,
    number, first window and end, and where the bytes begin that all windows of a
    full part share; these are width - 1 fewer than a window has.
    """
    low, high = (lead - n + 1) // width, lead // width
    each = high - low + 1
    row = np.repeat(np.arange(len(n)), each)
    part = high[row] - np.arange(len(row)) + np.repeat(np.cumsum(each) - each, each)
    core = lead[row] - part * width
    return row, part, np.maximum(core - width + 1, 0), np.minimum(core + 1, n[row]), core


def _narrower(crowded: DataFrame, width: int, size: int) -> DataFrame:
    """Cut stretches into those of at most width windows, keyed by the bytes that all windows at these places share."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, lead, start = (batch[c].to_numpy().astype(np.int64) for c in ("n", "lead", "start"))
            row, part, first, end, core = _parts(lead, n, width)
            data, offsets = buffers(batch["bytes"])
            begin = offsets[row]
            shared = hash_spans(data, begin + core, begin + core - (width - 1) + size, BYTES)
            content = hash_spans(data, begin + first, begin + end - 1 + size, BYTES)
            key = mix(shared ^ mix(batch["key"].to_numpy().view(np.uint64)[row] + part.astype(np.uint64)))
            ids = pa.array(row)
            raw = batch["bytes"].buffers()[2]
            parts = pa.array([raw[a:b].to_pybytes() for a, b in zip((begin + first).tolist(), (begin + end - 1 + size).tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([
                *(batch[c].take(ids) for c in _DOCUMENT), *(pa.array(x.astype(np.int32)) for x in (start[row] + first, end - first, lead[row] - first)),
                pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), parts,
            ], [*_DOCUMENT, "start", "n", "lead", "key", "content", "bytes"])

    return crowded.mapInArrow(cut, f"{_STRETCH}, bytes binary")


def matchable(
    key: np.ndarray, lead: np.ndarray, n: np.ndarray, data: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that may equal a window of another stretch with the same key: stretch, first window and end."""
    row, part, first, end, core = _parts(lead, n, PART)
    core += offsets[row]
    shared = hash_spans(data, core, core - (PART - 1) + size, BYTES)
    _, kind, copies = np.unique(mix(shared ^ mix(key[row] + part.astype(np.uint64))), return_inverse=True, return_counts=True)
    row, first, end = (x[copies[kind] > 1] for x in (row, first, end))
    opens = np.ones(len(row), dtype=bool)
    opens[1:] = (row[1:] != row[:-1]) | (first[1:] != end[:-1])
    return row[opens], first[opens], end[np.append(opens[1:], True)[: len(row)]]


def _matched(groups: DataFrame, size: int) -> DataFrame:
    """Runs of windows that some other stretch of the same key holds too."""

    def indexed(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        data, offsets = buffers(table["bytes"])
        lead, n = (table[c].to_numpy().astype(np.int64) for c in ("lead", "n"))
        row, first, end = matchable(table["key"].to_numpy().view(np.uint64), lead, n, data, offsets, size)
        # Each run's windows with all their bytes, one run after the other.
        held = end - first - 1 + size
        offsets, begin = np.concatenate(([0], np.cumsum(held))), offsets[row] + first
        data = data[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], held)]
        hit = RunIndex(data, offsets).matches() >= size if len(data) else np.zeros(0, dtype=bool)
        # A run's last bytes start no window, so matches never reach the next run.
        edge = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
        begin, end = edge[::2], edge[1::2]
        of = np.searchsorted(offsets, begin, side="right") - 1
        ids = pa.array(row[of])
        start = table["start"].to_numpy()[row[of]] + first[of] + begin - offsets[of]
        return pa.RecordBatch.from_arrays([
            *(table[c].chunk(0).take(ids) for c in _DOCUMENT), pa.array(start.astype(np.int32)), pa.array((end - begin).astype(np.int32))
        ], [*_DOCUMENT, "start", "n"])

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        amount = 0
        for batch in batches:
            keys = batch["key"].to_numpy()
            begins = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
            if held and held[-1]["key"][-1].as_py() == keys[0]:
                begins = begins[1:]
            at = 0
            sizes = np.concatenate(([0], np.cumsum(batch["n"].to_numpy().astype(np.int64) - 1 + size)))
            for to in begins.tolist():
                if amount + sizes[to] - sizes[at] >= INDEXED:
                    yield indexed([*held, batch.slice(at, to - at)])
                    held, amount, at = [], 0, to
            if at < len(keys):
                held.append(batch.slice(at))
                amount += int(sizes[-1] - sizes[at])
        if held:
            yield indexed(held)

    dealt = groups.select("key", *_DOCUMENT, "start", "n", "lead", "bytes").repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(matched, "low long, high long, start int, n int")


def long_repeats(documents: DataFrame, size: int = 400) -> DataFrame:
    """doc_id, n_bytes, removed and kept of every document.

    removed lists the byte ranges (start, end) that are covered by strings of `size`
    bytes which also start anywhere else, in the same document or another; ranges
    that touch are one. kept holds all other bytes, joined. Strings overlap freely
    and are judged on the texts as given.

    A null text counts as empty. Texts shorter than `size` stay whole. A row that
    occurs twice is its own copy, so both lose all their text if it is long enough.
    Null and repeated ids are allowed, and other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = texts.withColumns({"low": F.xxhash64("doc_id", "text"), "high": F.xxhash64("text", "doc_id", F.lit(1))})
    long = named.where(F.octet_length("text") >= size).select(*_DOCUMENT, "text")

    repeated, open_ = _settled(_stretches(long, size), "stretches")
    open_ = stored(spark, _with_bytes(open_, long, size), "open-stretches")
    found = [repeated]
    for width in [w for w in WIDTHS if 2 * w < size]:
        found.append(_matched(open_.where(F.col("kinds") <= CROWD), size))
        crowded = open_.where(F.col("kinds") > CROWD)
        if crowded.isEmpty():
            break
        repeated, open_ = _settled(_narrower(crowded, width, size), f"stretches-{width}")
        found.append(repeated)

    marks = found[0]
    for more in found[1:]:
        marks = marks.union(more)
    marks = marks.groupBy(*_DOCUMENT).agg(F.collect_list(F.struct("start", "n")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, marks in zip(batch["text"], batch["marks"]):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                if not marks.is_valid:
                    removed.append([])
                    kept.append(data.tobytes())
                    continue
                start, n = (marks.values.field(c).to_numpy().astype(np.int64) for c in ("start", "n"))
                depth = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + n - 1 + size, -1)
                covered = np.cumsum(depth)[:-1] > 0
                edge = np.flatnonzero(np.diff(np.concatenate(([0], covered.astype(np.int8), [0]))))
                removed.append([{"start": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()])
                kept.append(data[~covered].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            sizes = pa.array([len(x.as_buffer()) for x in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(removed, kind), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "removed", "kept"])

    schema = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    return named.join(marks, _DOCUMENT, "left").select(F.col("doc_id").cast("long"), "text", "marks").mapInArrow(cut, schema)
