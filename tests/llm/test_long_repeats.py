from collections import Counter

import numpy as np
import pytest

from showstats.llm import long_repeats as module
from showstats.llm.run_index import RunIndex

SCHEMA = "doc_id long, text string, low string"


def expected(rows, size):
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    seen = Counter(t[k : k + size] for _, t in texts for k in range(len(t) - size + 1))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t), dtype=bool)
        for k in range(len(t) - size + 1):
            if seen[t[k : k + size]] > 1:
                gone[k : k + size] = True
        edge = np.flatnonzero(np.diff(np.concatenate(([0], gone.astype(np.int8), [0]))))
        kept = bytes(b for b, x in zip(t, gone) if not x)
        out.append((i, len(t), [tuple(x) for x in edge.reshape(-1, 2).tolist()], kept))
    return sorted(out, key=repr)


def check(spark, rows, size=60):
    found = module.long_repeats(spark.createDataFrame(rows, SCHEMA), size).collect()
    got = sorted(((r.doc_id, r.n_bytes, [tuple(x) for x in r.removed], bytes(r.kept)) for r in found), key=repr)
    assert got == expected(rows, size)


def words(rng, n):
    return "".join(rng.choice(list("abcdefghij é\n"), n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, a passage that most of them quote, runs of one letter, NULs, odd ids."""
    rng = np.random.default_rng(3)
    passage, base = words(rng, 75), words(rng, 900)
    quoting = [words(rng, int(rng.integers(0, 150))) + passage + words(rng, int(rng.integers(0, 150))) for _ in range(60)]
    near = [base[:k] + "#" + base[k:] for k in (100, 400, 410)]
    odd = [None, "", "short", "a" * 500, "ab" * 100, "\0" * 70 + "x" * 59, base, base, words(rng, 59), words(rng, 60)]
    texts = quoting + near + odd
    ids = [*range(len(texts) - 2), None, 1]
    return [(i, t, "other") for i, t in zip(ids, texts)] + [(5, quoting[5], "other")]


def test_equals_brute_force(spark, rows):
    check(spark, rows)


def test_crowded_grams_are_cut_narrower(spark, rows, monkeypatch):
    monkeypatch.setattr(module, "CROWD", 3)
    monkeypatch.setattr(module, "INDEXED", 500)
    check(spark, rows)


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, "only one text " * 3, "x")]])
def test_small_tables(spark, rows):
    check(spark, rows)


@pytest.mark.parametrize("length", [300, 450])
def test_index_takes_only_windows_that_can_match(length):
    rng = np.random.default_rng(5)
    size, passage = 400, rng.integers(0, 256, length)
    data = np.concatenate([np.concatenate((rng.integers(0, 256, 700), passage, rng.integers(0, 256, 600))) for _ in range(5)]).astype(np.uint8)
    found = module.stretches(data, np.arange(6) * (1300 + length), size)
    start, n = found["start"], found["n"]
    held = np.concatenate([data[a : a + k - 1 + size] for a, k in zip(start, n)])
    offsets = np.concatenate(([0], np.cumsum(n - 1 + size)))
    row, first, end = module.matchable(found["key"], found["lead"], n, held, offsets, size)
    taken = {int(start[r]) + k for r, a, b in zip(row, first, end) for k in range(a, b)}
    repeated = {i * (1300 + length) + 700 + k for i in range(5) for k in range(length - size + 1)}
    assert repeated <= taken
    assert len(taken) <= len(repeated) + (10 * module.PART if repeated else 0)


def test_index_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(60):
        texts = [bytes(rng.integers(0, 3, rng.integers(1, 30)).astype(np.uint8)) for _ in range(rng.integers(1, 6))]
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        tails = [t[k:] for t in texts for k in range(len(t))]
        longest = [
            max((next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for j, b in enumerate(tails) if j != i), default=0)
            for i, a in enumerate(tails)
        ]
        assert RunIndex(np.frombuffer(b"".join(texts), dtype=np.uint8), offsets).matches().tolist() == longest
