"""Mix sources to target weights by a minimum-cost flow.

A document may belong to several sources. Documents are aggregated by the set
of sources that they belong to; each set offers its words once at the lowest
cost, and again at a higher cost for every repetition. The flow routes words
from sets to source quotas at the least total cost, so nothing repeats while a
first copy is left. Which documents fill a set's share is then decided by a
seeded hash.
"""

from __future__ import annotations

import json
from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showstats.llm.storage import stored
from showstats.llm.words import texts

Pattern = tuple[str | None, ...]
SLOTS = 256
RANGE = 1 << 48


@F.arrow_udf(T.LongType())
def word_count(column: pa.Array) -> pa.Array:
    """Words of each text; a null text has none."""
    found = [t.n_words for _, t in texts(column)]
    return pa.array(np.concatenate(found) if found else [], pa.int64())


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in order of code point (null last) weigh weights, repeated as
    needed, and share `share` times all words. No target exceeds `most` times
    its source's size; what is cut goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, found, open_ = share * sum(sizes.values()), {}, set(order)
    while open_:
        total = sum(weight[s] for s in open_)
        over = [s for s in order if s in open_ and left * weight[s] / total > most * sizes[s]]
        if not over:
            return found | {s: left * weight[s] / total for s in open_}
        for s in over:
            found[s] = most * sizes[s]
        left -= sum(found[s] for s in over)
        open_ -= set(over)
    return found


def route(sizes: dict[Pattern, int], quotas: dict[str | None, float], most: int) -> dict[Pattern, float]:
    """Words taken of each set of sources, repeats counted, at the least total cost.

    The k-th copy of a word costs k. Paths are therefore filled copy by copy:
    while any first copy can still reach an open quota, even by moving another
    set's words to another of its sources, no second copy is taken.
    """
    open_ = dict(quotas)
    flow: dict[tuple[Pattern, str | None], float] = {}
    members: dict[str | None, list[Pattern]] = {}
    for pattern in sizes:
        for source in pattern:
            members.setdefault(source, []).append(pattern)
    for _ in range(most):
        left = {p: float(n) for p, n in sizes.items()}
        for start in sizes:
            while left[start] > 1e-6:
                came: dict = {start: None}
                queue, end = deque([start]), None
                while queue and end is None:
                    pattern = queue.popleft()
                    for source in pattern:
                        step = ("source", source)
                        if step in came:
                            continue
                        came[step] = pattern
                        if open_.get(source, 0) > 1e-6:
                            end = step
                            break
                        for other in members[source]:
                            if other not in came and flow.get((other, source), 0) > 1e-6:
                                came[other] = step
                                queue.append(other)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()  # a set, a source, a set that gives way there, its other source, ...
                moved = [flow[(path[i + 1], path[i][1])] for i in range(1, len(path) - 1, 2)]
                amount = min([left[start], open_[end[1]], *moved])
                for i in range(0, len(path), 2):
                    key = (path[i], path[i + 1][1])
                    flow[key] = flow.get(key, 0) + amount
                for i in range(1, len(path) - 1, 2):
                    flow[(path[i + 1], path[i][1])] -= amount
                left[start] -= amount
                open_[end[1]] -= amount
    taken = dict.fromkeys(sizes, 0.0)
    for (pattern, _), amount in flow.items():
        taken[pattern] += amount
    return taken


@dataclass(frozen=True)
class Share:
    """What is taken of one set of sources: full copies of every document, and one more of the chosen ones.

    Chosen are documents whose draw lies below `below` or among `also`.
    """

    full: int
    below: int
    also: tuple[int, ...]


@dataclass(frozen=True)
class Mix:
    sizes: dict[str | None, int]
    quotas: dict[str | None, float]
    shares: dict[str, Share]
    seed: int


def _draw(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(RANGE))


def _pattern(sources: Column) -> Column:
    """A set of sources as text; rows without any source belong to the null source."""
    filled = F.when(F.size(sources) > 0, sources).otherwise(F.array(F.lit(None).cast("string")))
    return F.to_json(F.array_sort(F.array_distinct(filled)))


def _fill(units: list[tuple[int, int]], gap: float) -> tuple[int, ...]:
    """Take (draw, words) in order of draw where they fit; one more if that ends nearer to the gap."""
    chosen, spare = [], None
    for draw, words in sorted(units):
        if words <= gap:
            chosen.append(draw)
            gap -= words
        elif spare is None or words < spare[1]:
            spare = (draw, words)
    return (*chosen, spare[0]) if spare and spare[1] - gap < gap else tuple(chosen)


def plan(
    sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 11, leaf: int = 1000
) -> Mix:
    """Decide how often each document is taken.

    sized: doc_id, sources (array) and size, as a stored table, since it is read
    a few times. The driver holds one entry per set of sources, and at most
    SLOTS counts and about `leaf` draws for each.
    """
    rows = sized.withColumns({"pattern": _pattern(F.col("sources")), "draw": _draw(seed)}).select("pattern", "draw", "size")
    found = rows.groupBy("pattern").agg(F.sum("size"), F.count("*")).collect()
    sizes = {tuple(json.loads(p)): int(n) for p, n, _ in found}
    keys = {tuple(json.loads(p)): p for p, _, _ in found}
    by_source: dict[str | None, int] = {}
    for pattern, n in sizes.items():
        for source in pattern:
            by_source[source] = by_source.get(source, 0) + n
    total = sum(sizes.values())
    quotas = targets(by_source, weights, share * total / max(sum(by_source.values()), 1), most)
    taken = route(sizes, quotas, most)

    full = {p: min(int((taken[p] + 1e-6) // n), most) if n else 0 for p, n in sizes.items()}
    gap = {keys[p]: taken[p] - full[p] * n for p, n in sizes.items() if n and full[p] < most and taken[p] - full[p] * n >= 1}
    low, high, width = dict.fromkeys(gap, 0), dict.fromkeys(gap, RANGE), RANGE
    leaves: dict[str, list[tuple[int, int]]] = {}
    searched = set(gap)
    while searched:  # narrow down the draw at which each share is full, SLOTS times at each step
        width //= SLOTS
        parts = _within(rows, {p: (low[p], high[p]) for p in searched})
        slot = F.floor((F.col("draw") - F.col("low")) / width)
        held: dict[str, list] = {p: [] for p in searched}
        for p, at, words, n in parts.groupBy("pattern", slot.alias("slot")).agg(F.sum("size"), F.count("*")).collect():
            held[p].append((int(at), int(words), int(n)))
        done = set()
        for p in searched:
            slots, first = sorted(held[p]), low[p]
            while slots and slots[0][1] <= gap[p]:
                gap[p] -= slots.pop(0)[1]
            at, _, n = slots.pop(0) if slots else (SLOTS, 0, 0)
            low[p], high[p] = first + at * width, first + (at + 1) * width
            if n <= leaf or width == 1:
                done.add(p)
                for at, _, more in slots:  # later documents may fit where the next one does not
                    n += more
                    if n > leaf:
                        break
                    high[p] = first + (at + 1) * width
        if done:
            fitting = _within(rows, {p: (low[p], high[p]) for p in done}).groupBy("pattern", "draw").agg(F.sum("size"))
            for p, draw, words in fitting.collect():
                leaves.setdefault(p, []).append((int(draw), int(words)))
        searched -= done
    shares = {keys[p]: Share(full[p], low.get(keys[p], 0), _fill(leaves.get(keys[p], []), gap.get(keys[p], 0.0))) for p in sizes}
    return Mix(by_source, quotas, shares, seed)


def _within(rows: DataFrame, ranges: dict[str, tuple[int, int]]) -> DataFrame:
    """The rows of each pattern whose draw lies in its range [low, high)."""
    spark = rows.sparkSession
    limits = spark.createDataFrame([(p, a, b) for p, (a, b) in ranges.items()], "pattern string, low long, high long")
    return rows.join(F.broadcast(limits), "pattern").where((F.col("draw") >= F.col("low")) & (F.col("draw") < F.col("high")))


def with_copies(documents: DataFrame, sources: Column, mix: Mix) -> DataFrame:
    """documents with a column `__copies`: how often the mix takes each row.

    Works on the rows in place: only the plan's shares are sent to them.
    """
    spark = documents.sparkSession
    shares = spark.createDataFrame(
        [(p, s.full, s.below, list(s.also)) for p, s in mix.shares.items()],
        "__pattern string, __full int, __below long, __also array<long>",
    )
    chosen = (F.col("__draw") < F.col("__below")) | F.array_contains("__also", F.col("__draw"))
    return (
        documents.withColumns({"__pattern": _pattern(sources), "__draw": _draw(mix.seed)})
        .join(F.broadcast(shares), "__pattern", "left")
        .withColumn("__copies", F.coalesce(F.col("__full") + chosen.cast("int"), F.lit(0)))
        .drop("__pattern", "__draw", "__full", "__below", "__also")
    )


def sized_documents(documents: DataFrame) -> DataFrame:
    """doc_id, source, its one-element array sources, and size in words, stored."""
    found = documents.select("doc_id", "source", F.array("source").alias("sources"), word_count("text").alias("size"))
    return stored(documents.sparkSession, found, "document-sizes")


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and taken.

    size: words of the text (null: 0); target: words to take from the source;
    taken: words of this document that the mix takes, repeats counted. Rows with
    the same doc_id and source are taken together; an empty table gives an empty
    result; reruns agree.
    """
    spark, sized = documents.sparkSession, sized_documents(documents)
    mix = plan(sized, **options)
    totals = spark.createDataFrame(
        [(s, n, float(mix.quotas[s])) for s, n in mix.sizes.items()], "named string, source_size long, target double"
    )
    return (
        with_copies(sized, F.col("sources"), mix)
        .join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("named")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("__copies") * F.col("size")).alias("taken"))
    )


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each row as often as it is taken, with the columns of documents."""
    repeated = with_copies(documents, F.array("source"), plan(sized_documents(documents), **options))
    return repeated.where("__copies > 0").withColumn("__copies", F.explode(F.sequence(F.lit(1), "__copies"))).select(*documents.columns)
