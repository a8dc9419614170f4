"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations learned from a sample turn vectors into balanced binary codes. The
codes are cut into substrings, one table for each; vectors that share a
substring are compared by their original components. The substring grows with
the logarithm of the number of vectors, and the number of tables follows from
the share of pairs at the threshold that may be missed. Both allow for the
vectors' common mean: codes are taken around it, where angles are wider.

Equal vectors are compared once. No table emits pairs: each task returns, for
every vector, how many vectors it newly links to and one link into its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showstats.llm.components import components
from showstats.llm.storage import stored

BLOCK = 1024
#: Cost of one more table for a vector, in comparisons with another vector.
TABLE_COST = 55


@dataclass(frozen=True)
class Coder:
    """Centre of the sample, and one rotation for each run of `width` bits times the tables that it serves."""

    centre: np.ndarray
    rotations: tuple[np.ndarray, ...]
    width: int
    tables: int

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """A substring of each vector's code for every table, as 32-bit numbers."""
        bits = np.concatenate([(unit - self.centre) @ r > 0 for r in self.rotations], axis=1)
        bits = bits[:, : self.width * self.tables].reshape(len(unit), self.tables, self.width)
        return (bits @ (1 << np.arange(self.width, dtype=np.int64))).astype(np.int32)


def learn_rotation(x: np.ndarray, seed: int, rounds: int = 40) -> np.ndarray:
    """A rotation of the centred rows that brings them close to the corners of a cube.

    Alternates between the nearest corner of each row and the rotation that
    fits those corners best.
    """
    start = np.random.default_rng(seed).standard_normal((x.shape[1], x.shape[1]))
    rotation = np.linalg.qr(start)[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(x.T @ np.where(x @ rotation > 0, 1.0, -1.0))
        rotation = u @ v
    return rotation


def fit(sample: np.ndarray, n: int, threshold: float, miss: float) -> Coder:
    """Codes for n vectors of which the sample (unit length, one per row) is a part."""
    dimensions = sample.shape[1]
    centre = sample.mean(axis=0)
    common = min(float(centre @ centre), threshold)
    # Chance that a bit agrees for a pair at the threshold, seen from the centre.
    same = 1 - math.acos((threshold - common) / max(1 - common, 1e-9)) / math.pi
    needed = lambda width: math.ceil(math.log(miss) / math.log1p(-(same**width))) if same < 1 else 1
    width = min(range(1, min(dimensions, 31) + 1), key=lambda w: needed(w) * (TABLE_COST + n / 2**w))
    tables = needed(width)
    per_rotation = dimensions // width
    # Each rotation serves whole substrings only; its left-over axes are cut off.
    rotations = [learn_rotation(sample - centre, k)[:, : per_rotation * width] for k in range(math.ceil(tables / per_rotation))]
    return Coder(centre, tuple(rotations), width, tables)


def _units(column: pa.Array | pd.Series, dimensions: int) -> np.ndarray:
    """Vectors at unit length in double precision; shorter ones are filled up with zeros."""
    rows = column.to_pylist() if isinstance(column, pa.Array) else list(column)
    out = np.zeros((len(rows), dimensions))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    out /= np.maximum(np.abs(out).max(axis=1, keepdims=True), 1e-300)
    return out / np.maximum(np.sqrt((out * out).sum(axis=1, keepdims=True)), 1e-300)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys from sorted batches; a run may span batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.column_stack([batch[k].to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and (values[a] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = values[a]
    if held:
        yield pa.Table.from_batches(held)


def _compare(group: pa.Table, threshold: float, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Links of one group that no earlier table has: ids, number of links, and smallest id around in the group."""
    ids, chunk = group["id"].to_numpy(), group["chunk"].to_numpy()
    unit = np.frombuffer(b"".join(group["unit"].to_pylist()), dtype=np.float64).reshape(-1, dimensions)
    codes = np.frombuffer(b"".join(group["codes"].to_pylist()), dtype=np.int32).reshape(len(ids), -1)
    copies, table = group["copies"].to_numpy(), group["table"][0].as_py()
    i, j = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
    if group["first"][0] != group["second"][0]:
        i, j = i[chunk[i] != chunk[j]], j[chunk[i] != chunk[j]]
    new = ~(codes[i, :table] == codes[j, :table]).any(axis=1)
    i, j = i[new], j[new]
    if not len(i):
        return None
    links = np.bincount(i, weights=copies[j], minlength=len(ids)) + np.bincount(j, weights=copies[i], minlength=len(ids))
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, before[i])
        if (least == before).all():
            break
    at = np.flatnonzero(links)
    return ids[at], links[at].astype(np.int64), least[at]


def near_duplicates(embeddings: DataFrame, threshold: float = 0.9, miss: float = 0.01, max_sample: int = 10_000) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors are linked where their cosine, in double precision, is at least the
    threshold; labels play no part. n_links counts the vectors linked directly,
    component_id is the smallest vec_id reachable over links, and kept marks the
    vector of that id. Of pairs right at the threshold about `miss` are not
    found, of closer pairs fewer; no pair below it is linked. Rotations are
    learned from at most max_sample vectors.

    Null and zero vectors, and those with null or non-finite components, link
    with nothing. Vectors of different length compare as if filled up with
    zeros. Repeated rows each count as a vector.
    """
    spark = embeddings.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = embeddings.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    key = [F.xxhash64("embedding").alias("low"), F.xxhash64(F.lit(1), "embedding").alias("high")]
    rows = rows.withColumns({"low": key[0], "high": key[1]})
    distinct = rows.where("embedding is not null").groupBy("low", "high").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    named = rows.select(F.col("vec_id").alias("id"), "low", "high", "embedding")
    vectors = stored(spark, distinct.join(named, ["id", "low", "high"]).dropDuplicates(["id", "low", "high"]), "vectors")
    n, dimensions = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    answer = lambda links, component: rows.select(
        "vec_id", links.alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )
    if not n:
        return answer(F.lit(0).cast("long"), F.col("vec_id"))

    sample = vectors.orderBy(F.xxhash64("id"), "id", "low").limit(max_sample).select("embedding").toPandas()
    coder = spark.sparkContext.broadcast(fit(_units(sample.embedding, dimensions), n, threshold, miss))
    tables = coder.value.tables

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 2000):
                part = batch.slice(a, 2000)
                unit = _units(part["embedding"], dimensions)
                codes = coder.value.codes(unit)
                arrays = [part["id"], part["copies"], pa.array([u.tobytes() for u in unit]), pa.array([c.tobytes() for c in codes]), pa.array(list(codes))]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "copies", "unit", "codes", "parts"])

    schema = "id long, copies long, unit binary, codes binary, parts array<int>"
    codes = stored(spark, vectors.select("id", "copies", "embedding").mapInArrow(coded, schema), "vector-codes")
    place = codes.select("id", F.posexplode("parts").alias("table", "code"))
    sizes = place.groupBy("table", "code").count().where("count > 1")
    chunks = sizes.select("table", "code", F.ceil(F.col("count") / BLOCK).alias("chunks"))
    dealt = (
        codes.select("id", "copies", "unit", "codes", F.posexplode("parts").alias("table", "code"))
        .join(chunks, ["table", "code"])
        .withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .withColumns({"first": F.least("chunk", "other"), "second": F.greatest("chunk", "other")})
        .drop("chunks", "other")
    )
    keys = ["table", "code", "first", "second"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, keys):
            found = _compare(group, threshold, dimensions)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["id", "links", "least"])

    partial = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(linked, "id long, links long, least long")
    partial = stored(spark, partial, "vector-links")
    links = partial.groupBy("id").agg(F.sum("links").alias("links"))
    found = components(partial.select("id", "least"))
    of_vector = distinct.join(links, "id", "left").join(found, "id", "left").select(
        "low", "high", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    rows = rows.join(of_vector, (rows.low == of_vector.low) & (rows.high == of_vector.high) & rows.embedding.isNotNull(), "left")
    return answer(F.coalesce("n_links", F.lit(0)), F.coalesce("component_id", "vec_id"))
