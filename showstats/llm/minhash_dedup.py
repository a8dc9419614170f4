"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents with equal shingle sets are represented by one of them. Signatures
are cut into bands; documents that share a band are candidates. Candidates'
signatures are compared a batch at a time, and a pair is dropped as soon as the
posterior probability that it is similar enough falls below a chosen bound.
What survives is verified on the full shingle sets.

Groups of copies may be large, so not all pairs of a band are formed. First
each document is compared with the smallest id of each of its bands, which
links nearly all of a group. Then only bands that still hold several components
are compared in full, in blocks of bounded size, and only across components.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showstats.llm.components import components
from showstats.llm.storage import stored
from showstats.llm.words import mix, seeds, texts, windows

SHINGLE = 5
BANDS, ROWS = 24, 5
HASHES = BANDS * ROWS
BATCH = 24
BLOCK = 1024
#: Shingles of each document that are compared between components.
SAMPLE = 512
_FACTORS = seeds(HASHES, 101) | np.uint64(1)
_TERMS = seeds(HASHES, 202)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the ascending 64-bit hashes of its distinct runs of five words.

    Fewer words form one shingle together; a text without words has none. A-Z
    count as lower case.
    """
    for _, t in texts(column):
        hashes = t.word_hashes()
        found, first = windows(hashes, t.first, SHINGLE)
        at = np.searchsorted(first, t.first)
        for i, n in enumerate(t.n_words):
            if n >= SHINGLE:
                yield np.unique(found[at[i] : at[i + 1]])
            elif n:
                whole = np.uint64(n)
                for h in hashes[t.first[i] : t.first[i + 1]]:
                    whole = mix(np.array([whole]) + h)[0]
                yield np.array([whole])
            else:
                yield np.empty(0, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """HASHES minima of the shingles, as 32-bit numbers."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for a in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[None, a : a + 2048] * _FACTORS[:, None] + _TERMS[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two 64-bit digests of the shingle set, and the signature of each document."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, low, high, signs = [], [], [], []
            for s in shingle_sets(batch["text"]):
                n.append(len(s))
                low.append(int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                high.append(int(mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                signs.append(signature(s).tobytes() if len(s) else b"")
            arrays = [batch["doc_id"], pa.array(n, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(signs, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "low", "high", "signature"])

    schema = "doc_id long, n_shingles long, low long, high long, signature binary"
    return documents.select("doc_id", "text").mapInArrow(signed, schema)


@functools.cache
def least_of(n: int, threshold: float, miss: float) -> int:
    """How many of n compared hashes must match for a pair to stay.

    With every similarity equally likely before, m matches of n leave the
    similarity at or above the threshold with the probability that a binomial
    draw of n + 1 at the threshold is at most m. Below `miss` the pair is dropped.
    """
    total, m = 0.0, -1
    while total < miss:
        m += 1
        total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
    return m


@functools.cache
def least_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """Of the first BATCH, 2 * BATCH, ... hashes, how many must match for a pair to stay."""
    return tuple(least_of(n, threshold, miss) for n in range(BATCH, HASHES + 1, BATCH))


def survivors(a: np.ndarray, b: np.ndarray, threshold: float, miss: float) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of signatures (rows of a and b) are never dropped, and how many of their hashes match."""
    left, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for k, least in enumerate(least_matches(threshold, miss)):
        at = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (a[left, at] == b[left, at]).sum(axis=1)
        left, matches = left[matches >= least], matches[matches >= least]
    return left, matches


def _matrix(column: pa.Array | list) -> np.ndarray:
    joined = b"".join(x.as_py() if isinstance(x, pa.Scalar) else x for x in column)
    return np.frombuffer(joined, dtype=np.uint32).reshape(-1, HASHES)


def smallest(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """id, n and the SAMPLE smallest shingles, as ascending 32-bit numbers, of the documents with the given ids."""

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"]))
            held = pa.array([(x[:SAMPLE] >> np.uint64(32)).astype(np.uint32).tobytes() for x in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(x) for x in sets], pa.int64()), held], ["id", "n", "sample"])

    texts_of = documents.withColumnRenamed("doc_id", "id").join(ids, "id", "left_semi")
    return texts_of.select("id", "text").mapInArrow(sampled, "id long, n long, sample binary").dropDuplicates(["id", "n"])


def overlapping(sample: np.ndarray, n: int, samples: np.ndarray, sizes: np.ndarray, threshold: float, miss: float) -> np.ndarray:
    """Which of several documents can be similar to one, by their smallest shingles.

    samples has a row for each document, padded with its last number. Sets that fit into a sample are compared
    in full; equal numbers of different shingles only add to what they share. Of larger sets, the smallest of
    their union are a fair draw, and pairs are dropped as by signatures.
    """
    place = np.minimum(np.searchsorted(sample, samples), len(sample) - 1)
    both = sample[place] == samples
    both[:, 1:] &= samples[:, 1:] != samples[:, :-1]
    shared = both.sum(axis=1)
    fits = shared >= threshold * (n + sizes - shared) - 1e-9
    for k in np.flatnonzero(np.maximum(sizes, n) > SAMPLE):
        drawn = np.union1d(sample, samples[k])[:SAMPLE]
        fits[k] = (both[k] & (samples[k] <= drawn[-1])).sum() >= least_of(len(drawn), threshold, miss)
    return fits


def _similar(pairs: DataFrame, signed: DataFrame, threshold: float, miss: float) -> DataFrame:
    """The pairs (a, b) whose signatures leave them possible."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, _ = survivors(_matrix(batch["signature_a"]), _matrix(batch["signature_b"]), threshold, miss)
            yield batch.select(["a", "b"]).take(pa.array(left))

    size = lambda x: signed.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("signature").alias(f"signature_{x}"))
    both = pairs.join(size("b"), "b").join(size("a"), "a")
    fits = F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b")
    return both.where(fits).select("a", "b", "signature_a", "signature_b").mapInArrow(compared, "a long, b long")


def _verified(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share at least percent of their union."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, known = [], None, None
            for i, b in enumerate(shingle_sets(batch["text_b"])):
                a = batch["text_a"][i]
                if last is None or not a.equals(last):  # one document often leads many pairs in a row
                    last, known = a, next(shingle_sets(pa.array([a.as_py()])))
                place = np.minimum(np.searchsorted(known, b), max(len(known) - 1, 0))
                common = int((known[place] == b).sum()) if len(known) and len(b) else 0
                keep.append(common > 0 and 100 * common >= percent * (len(known) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    text = lambda x: documents.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(linked, "a long, b long")


def joining(a: np.ndarray, b: np.ndarray, matches: np.ndarray) -> list[int]:
    """Fewest of the pairs of components (a, b) that join all that the pairs can join, those with most matches first."""
    parent = {c: c for c in np.union1d(a, b).tolist()}
    missing, chosen = len(parent) - 1, []

    def top(c: int) -> int:
        while parent[c] != c:
            parent[c] = c = parent[parent[c]]
        return c

    order = np.argsort(-matches, kind="stable")
    for k, x, y in zip(order.tolist(), a[order].tolist(), b[order].tolist()):
        x, y = top(x), top(y)
        if x != y:
            parent[x] = y
            chosen.append(k)
            missing -= 1
            if not missing:
                break
    return chosen


def _across(
    bands: DataFrame, signed: DataFrame, documents: DataFrame, found: DataFrame, threshold: float, miss: float, every: bool
) -> DataFrame:
    """Possible pairs (a, b) of different components in bands of three or more documents.

    Bands of two were decided by their only pair. A band's documents are dealt
    to chunks, and each pair of chunks is compared in a task of its own, first by
    signatures, then by samples of the shingles. Unless every pair is asked for,
    a task returns only the likeliest pairs that would join its components: as
    many as components, not as their pairs.
    """

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        signs, of, chunk, n = _matrix(list(group.signature)), group.component.to_numpy(), group.chunk.to_numpy(), group.n.to_numpy()
        ids, single = group.id.to_numpy(), group["first"].iloc[0] == group["second"].iloc[0]
        held = [np.frombuffer(x, dtype=np.uint32) for x in group["sample"]]
        samples = np.array([np.pad(x, (0, SAMPLE - len(x)), mode="edge") for x in held])
        pairs, matches = [np.empty((0, 2), dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for i in range(len(group) - 1):
            later = np.arange(i + 1, len(group))
            fits = (of[later] != of[i]) & (np.minimum(n[later], n[i]) >= threshold * np.maximum(n[later], n[i]))
            later = later[fits if single else fits & (chunk[later] != chunk[i])]
            if len(later):
                left, equal = survivors(np.broadcast_to(signs[i], (len(later), HASHES)), signs[later], threshold, miss)
                near = overlapping(held[i], n[i], samples[later[left]], n[later[left]], threshold, miss)
                pairs.append(np.column_stack((np.full(near.sum(), i), later[left[near]])))
                matches.append(equal[near])
        possible = np.concatenate(pairs)
        if not every:
            possible = possible[joining(of[possible[:, 0]], of[possible[:, 1]], np.concatenate(matches))]
        return pd.DataFrame(np.sort(ids[possible], axis=1), columns=["a", "b"])

    member = bands.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (
        member.groupBy("band")
        .agg(F.count("*").alias("size"), F.min("component").alias("least"), F.max("component").alias("most"))
        .where("size > 2 and least != most")
        .select("band", F.ceil(F.col("size") / BLOCK).alias("chunks"))
    )
    crowd = stored(signed.sparkSession, member.join(mixed, "band"), "crowds")
    samples = smallest(documents, stored(signed.sparkSession, crowd.select("id").distinct(), "crowded"))
    dealt = crowd.withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    dealt = dealt.withColumns({"first": F.least("chunk", "other"), "second": F.greatest("chunk", "other")})
    return (
        dealt.join(signed.join(samples, ["id", "n"]), "id")
        .select("band", "first", "second", "chunk", "id", "component", "n", "signature", "sample")
        .groupBy("band", "first", "second")
        .applyInPandas(compared, "a long, b long")
        .distinct()
    )


def band_keys(signed: DataFrame) -> DataFrame:
    """One row (band, id) for each band of each signature; a band's key holds its number and all its hashes."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = _matrix(batch["signature"]).reshape(-1, BANDS, ROWS).astype(np.uint64)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signs.shape[:2])
            for k in range(ROWS):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signs[:, :, k])
            ids = np.repeat(batch["id"].to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(key.ravel().view(np.int64)), pa.array(ids)], ["band", "id"])

    return signed.select("id", "signature").mapInArrow(keyed, "band long, id long")


def near_duplicates(documents: DataFrame, percent: int = 75, miss: float = 1e-4) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of five-word shingles share at least
    percent of their union. component_id is the smallest doc_id reachable over
    links, and kept marks the document of that id. miss is the probability at
    which a candidate is dropped without verification.

    A document without words is linked with nothing, nor is a row without an
    id, which is kept. Repeated rows get the same answer.
    """
    spark: SparkSession = documents.sparkSession
    threshold = percent / 100
    documents = documents.select("doc_id", "text")
    rows = stored(spark, signatures(documents), "signatures")
    named = rows.where("doc_id is not null and n_shingles > 0")
    sets = named.groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("leader"))
    leaders = sets.select(F.col("leader").alias("doc_id"), "n_shingles", "low", "high")
    key = ["doc_id", "n_shingles", "low", "high"]
    signed = named.join(leaders, key, "left_semi").dropDuplicates(key)
    signed = signed.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "signature")
    signed = stored(spark, signed, "leaders")

    bands = band_keys(signed)
    shared = bands.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("size")).where("size > 1").select("band", "a")
    bands = stored(spark, bands.join(shared, "band"), "bands")
    pairs = bands.where("a != id").select("a", F.col("id").alias("b")).distinct()
    links = stored(spark, _verified(_similar(pairs, signed, threshold, miss), documents, percent), "links")
    found = components(links)
    for every in (False, True):
        more = stored(spark, _across(bands.select("band", "id"), signed, documents, found, threshold, miss, every), "pairs")
        if more.isEmpty():
            break
        new = stored(spark, _verified(more, documents, percent), "links")
        links = links.union(new)
        found = components(links)
        # If all pairs that would join components do link them, nothing between components is left.
        if new.distinct().count() == more.count():
            break

    # Copies follow the document that stands for their set.
    of_set = sets.join(found.withColumnRenamed("id", "leader"), "leader", "left").select(
        "n_shingles", "low", "high", F.coalesce("component", "leader").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        rows.select("doc_id", "n_shingles", "low", "high")
        .join(of_set, ["n_shingles", "low", "high"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_copies(documents: DataFrame, **options) -> DataFrame:
    """One document of each group of near-duplicates, with all columns, and all rows without an id."""
    dropped = near_duplicates(documents, **options).where(~F.col("kept")).select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
