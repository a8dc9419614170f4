"""Near-duplicate texts and vectors, components and repeated passages against brute force."""

import random

import numpy as np
import pytest

from showstats.llm import embedding_dedup, minhash_dedup, repeated_passages
from showstats.llm.components import components

DOCUMENTS = "doc_id long, text string, id string, n string, n_chars long"


def roots(ids, links):
    of = {i: i for i in ids}

    def root(x):
        while of[x] != x:
            x = of[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        of[b] = a
    return {i: root(i) for i in ids}


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7000, 200), (300, 300), (200, 7000)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    expected = roots({x for link in links for x in link}, links)
    assert found == {i: c for i, c in expected.items() if i != 300}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def test_near_duplicate_documents_match_brute_force(spark):
    draw = random.Random(9)
    word = lambda: f"w{draw.randrange(5000)}"
    texts = []
    for _ in range(25):  # families of edited copies around the threshold
        base = [word() for _ in range(80)]
        for k in range(8):
            copy = list(base)
            for _ in range(k // 2 + 1):
                copy[draw.randrange(80)] = word()
            texts.append(" ".join(copy))
    texts += ["Same  text", "same\ttext", "", None, " ", "a b c d e", "x " * 3000] + [texts[0]] * 30
    rows = [(i + 5, t, "x", "y", 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[0], (None, texts[0], "x", "y", 1)], DOCUMENTS)
    sets = {i: shingles(t) for i, t, *_ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = roots(sets, links)
    found = minhash_dedup.near_duplicates(documents).collect()
    assert len(found) == len(rows) + 2
    for r in found:
        if r.doc_id is None:
            assert r.kept and r.component_id is None
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)
    kept = minhash_dedup.without_copies(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len(set(expected.values())) + 2
    assert minhash_dedup.near_duplicates(documents.limit(0)).count() == 0


def test_crowded_families_around_the_threshold_match_brute_force(spark):
    """Many made-up copies of one text, each pair of which may or may not be similar enough; some exceed a sample."""
    draw = random.Random(4)
    texts = []
    for size, copies, edits in ((120, 150, (1, 3)), (900, 60, (10, 16))):
        base = [f"w{draw.randrange(9000)}" for _ in range(size)]
        for _ in range(copies):
            copy = list(base)
            for at in draw.sample(range(size), draw.randint(*edits)):
                copy[at] = f"v{draw.randrange(9000)}"
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = minhash_dedup.near_duplicates(spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], DOCUMENTS))
    assert {r.doc_id: r.component_id for r in found.collect()} == roots(sets, links)


def test_joining_pairs_are_as_few_as_components():
    a, b = np.array([1, 1, 2, 7, 2]), np.array([2, 3, 3, 8, 1])
    assert sorted(minhash_dedup.joining(a, b, np.array([5, 9, 8, 1, 7]))) == [1, 2, 3]
    assert minhash_dedup.joining(a[:0], b[:0], a[:0]) == []


def test_near_duplicate_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((60, 24))
    x = np.concatenate([base + draw.standard_normal(base.shape) * s for s in (0, 0.1, 0.2, 0.3, 0)]).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 24, 1), (903, [1.0, None], 1), (904, [float("nan")] * 24, 1), (905, [float("inf"), 1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = np.triu(unit @ unit.T >= 0.9, 1)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(table).collect()}
    assert len(found) == len(rows) + len(odd)
    for i, *_ in odd:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    links = near.sum(axis=0) + near.sum(axis=1)
    n = np.array([found[i].n_links for i in range(len(x))])
    assert (n <= links).all()
    assert n.sum() >= 0.95 * links.sum()
    closest = roots(range(len(x)), np.argwhere(np.triu(unit @ unit.T >= 0.97, 1)))
    assert all(found[i].component_id == found[c].component_id for i, c in closest.items())
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("mean_cosine", [0, 0.4, 0.6])
def test_vectors_with_a_common_mean_meet_in_some_table(mean_cosine):
    draw = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    common = unit(draw.standard_normal((1, 64)))
    spread = lambda: unit(draw.standard_normal((1500, 64)))
    x = unit(mean_cosine**0.5 * common + (1 - mean_cosine) ** 0.5 * spread())
    # Partners at a cosine of 0.9 that share the mean.
    y = unit(common * (x @ common.T) + (x - common * (x @ common.T)) * (0.9 - mean_cosine) / (1 - mean_cosine)
             + (1 - mean_cosine - (0.9 - mean_cosine) ** 2 / (1 - mean_cosine)) ** 0.5 * unit(draw.standard_normal(x.shape) @ (np.eye(64) - common.T @ common)))
    at_threshold = np.abs((x * y).sum(axis=1) - 0.9) < 0.01
    coder = embedding_dedup.fit(x, 10**6, 0.9, 0.01)
    met = (coder.codes(x) == coder.codes(y)).any(axis=1)[at_threshold]
    assert len(met) > 200 and met.mean() > 0.975


def test_repeated_passages_are_cut_once(spark):
    draw = random.Random(5)
    prose = lambda n: " ".join(f"é{draw.randrange(10**6)}" for _ in range(n))
    passage = ". ".join(prose(12) for _ in range(5)) + "."
    own = {i: prose(40) for i in range(1, 7)}
    texts = {
        1: f"{own[1]}\n{passage}\n{own[1][:20]}", 2: f"{own[2]}\n{passage.upper().replace('É', 'é')}", 3: f"{own[3]} {passage} {own[3]}",
        4: f"Short line.\n{own[4]}", 5: f"Short line.\n{own[5]}", 6: None, 7: "", 8: passage + " " + passage,
    }
    documents = spark.createDataFrame([(i, t, "x", "y", -1) for i, t in texts.items()] * 2, DOCUMENTS)
    found = repeated_passages.repeated_passages(documents).collect()
    assert {r.doc_id for r in found} == {2, 3, 8}
    assert {r.first_doc_id for r in found} == {1}
    by_doc = {r.doc_id: texts[r.doc_id][r.start : r.end] for r in found}
    assert by_doc[2] == texts[2].split("\n")[1]
    assert by_doc[3] in passage and len(by_doc[3].split()) >= 48  # all but the sentence that the text before runs into
    assert by_doc[8] == texts[8]
    left = repeated_passages.without_passages(documents, repeated_passages.repeated_passages(documents))
    assert left.columns == documents.columns
    rows = {r.doc_id: r for r in left.collect()}
    assert left.count() == 2 * len(texts)
    assert [rows[i].text for i in (1, 4, 5, 6, 7, 8)] == [texts[1], texts[4], texts[5], None, "", ""]
    assert rows[2].text == own[2] + "\n" and rows[2].n_chars == len(own[2]) + 1 and rows[4].n_chars == -1
    assert repeated_passages.repeated_passages(documents.limit(0)).count() == 0


def test_short_passages_inside_sentences_and_repeated_lines_are_cut(spark):
    draw = random.Random(6)
    prose = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    start, middle, end = prose(22), prose(9) + ".", prose(22)
    line = "All rights reserved."
    texts = {
        1: f"{prose(9)} {start}. {middle} {end} {prose(9)}.\n{line}",
        2: f"{prose(9)} {start}. {middle} {end} {prose(9)}.\n{line}\n{prose(9)}",
        3: f"{prose(9)}. {line} {prose(9)}.",  # three words inside a line
    }
    documents = spark.createDataFrame([(i, t, "x", "y", -1) for i, t in texts.items()], DOCUMENTS)
    found = repeated_passages.repeated_passages(documents).orderBy("start").collect()
    assert [(r.doc_id, texts[2][r.start : r.end]) for r in found] == [(2, middle), (2, line)]


def test_punctuation_at_the_edges_of_a_repeated_line_does_not_count(spark):
    line = "one two, three four five six seven eight nine"
    texts = [line, f"{line}.", f'"{line}!"', f"\u201c{line}\u201d", f"- {line} \u2026", line.replace(",", ""), "... --- ...", "... -- ..."]
    documents = spark.createDataFrame([(i, t, "x", "y", -1) for i, t in enumerate(texts)], DOCUMENTS)
    found = repeated_passages.repeated_passages(documents).collect()
    assert {r.doc_id: texts[r.doc_id][r.start : r.end] for r in found} == {i: texts[i] for i in (1, 2, 3, 4)}
