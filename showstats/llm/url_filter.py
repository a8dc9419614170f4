"""URL filter: explicit host and path rules first, a character model ratio for all other URLs.

URLs that a rule allows or blocks are the examples. One Markov model is
counted over the allowed, one over the blocked ones; a URL's score is the
difference of the two log likelihoods per character. The score above which a
URL is allowed is set on a fifth of the examples that the models have not
counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showstats.llm.characters import N, cells, log_probabilities
from showstats.llm.words import texts

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STEP = 0.01


@dataclass(frozen=True)
class Rule:
    """A host and path prefix such as ``example.org/fr/``, and whether its URLs are allowed."""

    pattern: str
    allow: bool

    def matches(self, host: Column, path: Column) -> Column:
        domain, slash, rest = self.pattern.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)


def with_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, url, host, path, and the longest matching rule with its verdict (both null if none matches).

    The host follows the first ``://`` and has A-Z lower-cased; the path ends at
    ``?`` or ``#``. A null URL, or one without ``://``, has an empty host and path.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    split = pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.pattern)):
        found = r.matches(F.col("host"), F.col("path"))
        rule = F.when(found, r.pattern).otherwise(rule)
        verdict = F.when(found, "allow" if r.allow else "block").otherwise(verdict)
    return split.select("*", rule.alias("rule"), verdict.alias("rule_verdict"))


def _scored(ratios: np.ndarray):
    """A mapInArrow function that appends each URL's log-likelihood difference per character."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0)]
            for _, t in texts(batch["seen"]):
                at, row = cells(t)
                found.append(np.bincount(row, weights=ratios[at], minlength=len(t)) / np.bincount(row, minlength=len(t)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], [*batch.schema.names, "score"])

    return scored


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (``allow`` or ``block``) and score.

    A rule's verdict stands; the model decides the rest from host and path. The
    score is positive where a URL resembles the allowed examples more. Without
    examples of both kinds every undecided URL is allowed. Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    judged = with_rules(pages, rules).withColumn("seen", F.concat("host", "path"))
    examples = judged.where(F.col("rule").isNotNull()).select(
        (F.col("rule_verdict") == "allow").cast("int").alias("label"), "seen", (F.crc32("seen") % 5 == 0).alias("calibrates")
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, N**4), dtype=np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for first, t in texts(batch["seen"]):
                at, row = cells(t)
                for label in (0, 1):
                    counts[label] += np.bincount(at[labels[first + row] == label], minlength=N**4)
        label, cell = np.nonzero(counts)
        arrays = [pa.array(label, pa.int32()), pa.array(cell, pa.int32()), pa.array(counts[label, cell], pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["label", "cell", "n"])

    totals = (
        examples.where(~F.col("calibrates"))
        .select("label", "seen")
        .mapInArrow(counted, "label int, cell int, n long")
        .groupBy("label", "cell")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # at most 2 * 32**4 rows
    )
    counts = np.zeros((2, N**4))
    counts[totals.label, totals.cell] = totals.n
    if not counts.any(axis=1).all():
        ratios, threshold = np.zeros(N**4), 0.0
    else:
        ratios = log_probabilities(counts[1]) - log_probabilities(counts[0])
        threshold = _threshold(examples.where("calibrates").select("label", "seen").mapInArrow(_scored(ratios), "label int, seen string, score double"))
    verdict = F.coalesce("rule_verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    schema = "page_id long, host string, path string, rule string, rule_verdict string, seen string, score double"
    return (
        judged.select("page_id", "host", "path", "rule", "rule_verdict", "seen")
        .mapInArrow(_scored(ratios), schema)
        .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
    )


def _threshold(scored: DataFrame) -> float:
    """The score that parts allowed from blocked examples with the smallest sum of both error rates."""
    step = F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "score")) / STEP).cast("int")
    rows = scored.groupBy(step.alias("step"), "label").count().toPandas()  # at most 8002 rows
    steps = np.arange(rows.step.min(), rows.step.max() + 2) if len(rows) else np.zeros(1)
    totals = [max(rows["count"][rows.label == y].sum(), 1) for y in (0, 1)]
    below = [np.array([rows["count"][(rows.label == y) & (rows.step < s)].sum() for s in steps]) / totals[y] for y in (0, 1)]
    best = np.flatnonzero(np.isclose(below[0] - below[1], (below[0] - below[1]).max()))
    return float((steps[best[0]] + steps[best[-1]] - 1) / 2 * STEP)
