"""How far the sources of a language depart from each other, and by which terms.

The departure of source i from source j is summed over the whole vocabulary of
their language. Most terms are missing from most sources, so every pair starts
from the value that it would have without any term and gets corrections: one for
each term that either source holds, and one more for each term that both hold.

The last kind is found in a frequent-pattern tree. A term's row lists the sources
that hold it, in order, with their counts. Equal rows are one path with a
multiplicity, and rows that start alike share the path's head, so each node meets
each of its ancestors once, however many terms run through both.

All arithmetic is on whole numbers, so the result is exact and reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showstats.llm.storage import stored
from showstats.llm.words import slices

#: Probabilities are whole numbers of this many parts.
PARTS = 1_000_000_000
SLICE = 1 << 23
#: Bytes of terms: ASCII letters and all characters beyond ASCII.
LETTER = np.array([i >= 128 or chr(i).isalpha() for i in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_COUNTED = "lang string, source string, term string, n long, docs long"


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of consecutive documents, A-Z in lower case, and the document of each."""
    letter = LETTER[data]
    opens, closes = letter.copy(), letter.copy()
    opens[1:] &= ~letter[:-1]
    closes[:-1] &= ~letter[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edge], closes[edge - 1] = letter[edge], letter[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    bounds = np.concatenate(([0], np.cumsum(end - start)))
    terms = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(LOWER[data[letter]]))
    return terms, np.searchsorted(offsets, start, side="right") - 1


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents that hold it, by language and source."""
    for batch in batches:
        langs, sources = (batch[c].dictionary_encode() for c in ("lang", "source"))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        for row, data, offsets in slices(batch["text"], SLICE):
            terms, of = _terms(data, offsets)
            if not len(terms):
                continue
            coded = terms.dictionary_encode()
            size = len(coded.dictionary)
            in_doc, n = np.unique(of * size + coded.indices.to_numpy(), return_counts=True)
            key, place = np.unique(group[row + in_doc // size] * size + in_doc % size, return_inverse=True)
            of_group = key // size
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(of_group // len(sources.dictionary))),
                sources.dictionary.take(pa.array(of_group % len(sources.dictionary))),
                coded.dictionary.take(pa.array(key % size)).cast(pa.string()),
                pa.array(np.bincount(place, weights=n).astype(np.int64)),
                pa.array(np.bincount(place)),
            ], ["lang", "source", "term", "n", "docs"])


def _departure(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections of all pairs of sources for the terms that both hold.

    Rows come sorted, so the tree's nodes are the places where a row leaves the
    path of the row before it. p is a source's probability of a term, p0 that of
    a term which it lacks.
    """
    for batch in batches:
        rows = batch["items"]
        size = np.diff(rows.offsets.to_numpy()).astype(np.int64)
        if not size.sum():
            continue
        begin = np.concatenate(([0], np.cumsum(size)))[:-1]
        flat = rows.flatten()
        langs, sources = batch["lang"].dictionary_encode(), flat.field("source").dictionary_encode()
        row = np.repeat(np.arange(len(size)), size)
        code = langs.indices.to_numpy().astype(np.int64)[row] * len(sources.dictionary) + sources.indices.to_numpy()
        p, p0 = flat.field("p").to_numpy(), flat.field("p0").to_numpy()

        depth = np.arange(len(row)) - begin[row]
        above = np.where((row > 0) & (depth < size[row - 1]), begin[row - 1] + depth, -1)
        differs = (above < 0) | (code != code[above]) | (p != p[above])
        leaves = size.copy()  # depth at which a row leaves the path before it
        np.minimum.at(leaves, row[differs], depth[differs])
        before = np.concatenate(([0], np.cumsum(batch["terms"].to_numpy())))

        keys, values = [], []
        for d in range(1, size.max()):
            turns = np.flatnonzero((leaves <= d))
            through = before[np.append(turns[1:], len(size))] - before[turns]
            deep = size[turns] > d
            node, through = (begin[turns] + d)[deep][:, None], through[deep][:, None]
            up = node - np.arange(1, d + 1)
            for i, j in ((up, node), (node, up)):
                both = _departure(p[i], p[j]) - _departure(p[i], p0[j]) - _departure(p0[i], p[j]) + _departure(p0[i], p0[j])
                keys.append(np.stack(np.broadcast_arrays(code[i], code[j]), axis=-1).reshape(-1, 2))
                values.append((both * through).ravel())
        if keys:
            pairs = np.concatenate(keys)
            wide = len(langs.dictionary) * len(sources.dictionary)
            found, place = np.unique(pairs[:, 0] * wide + pairs[:, 1], return_inverse=True)
            total = np.zeros(len(found), dtype=np.int64)
            np.add.at(total, place, np.concatenate(values))
            i, j = found // wide, found % wide
            name = lambda x: sources.dictionary.take(pa.array(x % len(sources.dictionary)))
            lang = langs.dictionary.take(pa.array(i // len(sources.dictionary)))
            yield pa.RecordBatch.from_arrays([lang, name(i), name(j), pa.array(total)], ["lang", "source", "item", "value"])


def _probability(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(PARTS * (n + 1) / (total + terms)), without rounding."""
    return 1 + F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(PARTS), (total + terms).cast("decimal(20,0)"))


def _departs(p: Column | str, q: Column | str) -> Column:
    p, q = (F.col(x) if isinstance(x, str) else x for x in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def departures(documents: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source of a language apart.

    Part `pair` compares a source with every other source of its language (item),
    over all terms that at least least_docs of the language's documents hold. Part
    `term` lists the `top` terms (item) that the source uses more than its language
    does. Ranks count from 1 by falling value, then by item.

    A probability is p = 1 + floor(10^9 * (n + 1) / (N + V)), with n occurrences of
    the term among N of all V terms; p departs from q by floor((p - q)^2 / q).

    Null languages, sources and texts count as ''. A source without any term is
    compared too. In a language without terms all pairs have value 0. Repeated rows
    count as often as they occur; other columns are ignored, and an empty table
    gives no rows.
    """
    spark = documents.sparkSession
    filled = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = filled.mapInArrow(_counted, _COUNTED).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    rows = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("items")
    )
    rows = stored(spark, rows.where(F.col("docs") >= least_docs).drop("docs"), "term-rows")

    held = rows.select("lang", F.explode("items").alias("item")).groupBy("lang", "item.source").agg(F.sum("item.n").alias("total"))
    terms = rows.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = filled.select("lang", "source").distinct().join(held, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"])
    absent = F.when(F.col("terms") > 0, _probability(F.lit(0), F.col("total"), F.col("terms")))
    # Tables of one row per source: stored, they have a known size, by which Spark chooses the joins.
    groups = stored(spark, groups.withColumn("p0", absent), "sources")
    totals = groups.where("terms > 0").groupBy("lang", "terms", "lang_total").agg(
        F.map_from_entries(F.collect_list(F.struct("source", F.struct("total", "p0")))).alias("of")
    )
    totals = stored(spark, totals, "languages")

    of = lambda x: F.element_at("of", x["source"])
    weighed = rows.join(totals, "lang").select(
        "lang", "term", _probability(F.col("n"), F.col("lang_total"), F.col("terms")).alias("q"),
        F.transform("items", lambda x: F.struct(
            x["source"].alias("source"), _probability(x["n"], of(x)["total"], F.col("terms")).alias("p"), of(x)["p0"].alias("p0"),
        )).alias("items"),
    )
    each = weighed.select("lang", "term", "q", F.inline("items"))
    own_terms = each.where("p > q").select("lang", "source", F.col("term").alias("item"), _departs("p", "q").alias("value"))

    other = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"), "terms")
    apart = F.col("source") != F.col("item")
    exact = lambda c: c.cast("decimal(38,0)").alias("value")
    base = groups.select("lang", "source", "p0").join(other, "lang").where(apart).select(
        "lang", "source", "item", exact(F.coalesce(F.col("terms") * _departs("p0", "q0"), F.lit(0)))
    )
    single = each.groupBy("lang", "source", "p", "p0").agg(F.count("*").alias("n")).join(other, "lang").where(apart)
    one_sided = single.select("lang", F.inline(F.array(
        F.struct("source", "item", exact(F.col("n") * (_departs("p", "q0") - _departs("p0", "q0")))),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), exact(F.col("n") * (_departs("q0", "p") - _departs("q0", "p0")))),
    )))
    paths = weighed.where(F.size("items") > 1).groupBy("lang", "items").agg(F.count("*").alias("terms"))
    two_sided = paths.repartitionByRange("lang", "items").sortWithinPartitions("lang", "items").mapInArrow(
        _shared, "lang string, source string, item string, value long"
    )
    pairs = base.union(one_sided).union(two_sided.withColumn("value", exact(F.col("value"))))
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))
    return _ranked(pairs, "pair").union(_ranked(own_terms, "term").where(F.col("rank") <= top))
