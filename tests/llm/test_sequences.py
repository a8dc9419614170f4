"""Mixing, packing and the class model."""

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from showstats.llm import class_model, mixing, packing

DOCUMENTS = "doc_id long, text string, source string, size string, copies string"


def test_targets_share_out_what_small_sources_cannot_take():
    found = mixing.targets({"a": 10, "b": 1000, None: 1000}, (5, 2, 1), 1.5, 2)
    assert found["a"] == 20 and math.isclose(sum(found.values()), 1.5 * 2010)
    assert math.isclose(found["b"], 2 * found[None])
    assert mixing.targets({}, (5, 2, 1), 1.5, 2) == {}


def test_flow_repeats_nothing_while_first_copies_are_left():
    taken = mixing.route({("a",): 100, ("b",): 50, ("a", "b"): 100}, {"a": 100, "b": 180}, 2)
    assert taken == {("a",): 100, ("b",): 80, ("a", "b"): 100}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), f"s{i % 7}" if i % 7 else None, "x", "y") for i in range(6000)]
    rows += [(9000, None, "s1", "x", "y"), (9001, "", "empty", "x", "y"), (None, "a b", "s2", "x", "y")]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    found = mixing.mix_documents(documents, leaf=50).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 90
    again = mixing.mix_documents(documents.repartition(5), leaf=50).collect()
    assert Counter(again) == Counter(found)
    copies = mixing.mixed(documents, leaf=50)
    assert copies.columns == documents.columns
    assert sum(len((r.text or "").split()) for r in copies.collect()) == sum(r.taken for r in found)
    assert mixing.mixed(documents.limit(0)).count() == 0


@pytest.mark.parametrize(("dimensions", "depth"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_single_steps(dimensions, depth):
    points = np.array(list(itertools.product(range(1 << depth), repeat=dimensions)))
    places = packing.hilbert_index(points, depth)
    assert sorted(places) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_packing_round_trip(spark):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(file):
        pytest.skip("no tokenizer file")
    texts = {1: "It's one  text", 2: None, 3: "", 4: "long words " * 3000, 5: "漢字　é\n\tx 123", **{i: f"text {i}" for i in range(10, 200)}}
    documents = spark.createDataFrame([(i, t, "s", "x", "y") for i, t in texts.items()], DOCUMENTS)
    pieces = packing.pack(documents, file).withColumn("crc", packing.ids_crc32("ids")).collect()
    tokenizer = tokenizers.Tokenizer.from_file(file)
    for i, text in texts.items():
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.start)
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert b"".join(r.ids for r in own) == ids.tobytes()
        assert all(r.doc_tokens == len(ids) and r.crc == zlib.crc32(r.ids) and 4 * r.length == len(r.ids) for r in own)
    for _, held in itertools.groupby(sorted(pieces, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        held, at = list(held), 0
        for r in held:
            assert r.offset == at
            at += r.length
        assert at <= 2048 and at & (at - 1) == 0
    assert packing.pack(documents.limit(0), file).count() == 0


def test_words_are_put_together_from_remembered_pieces():
    """Every sign that plain words may hold, and made-up words with what the tokenizer treats apart."""
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(file):
        pytest.skip("no tokenizer file")
    tokens, tokenizer = packing.WordTokens(file), tokenizers.Tokenizer.from_file(file)
    made_up = [f"{chr(i)}a{chr(i)}b,{chr(i)}" for i in range(33, 0x250)]
    made_up += ["<|endoftext|>a", "<|ENDOFTEXT|>", "DON'T", "'s's", "1'2", "\x00a\x1f", "H\u0331", "a" * 70 + "!", "東京,", "\u200bb"]
    ids = [np.array(tokenizer.encode(w, add_special_tokens=False).ids, dtype="<u4").tobytes() for w in made_up]
    assert tokens.encode([w.encode() for w in made_up]) == ids
    before = tokens.piece.cache_info().misses
    tokens.encode([b"mitulo mitulo, mitulo. (mitulo) Mitulo"])
    assert tokens.piece.cache_info().misses - before <= 5


def test_many_words_are_encoded_once(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(file):
        pytest.skip("no tokenizer file")
    tokens, tokenizer = packing.WordTokens(file), tokenizers.Tokenizer.from_file(file)
    learned, learn = [], tokens.learn
    monkeypatch.setattr(tokens, "learn", lambda words: learned.append(len(words)) or learn(words))
    texts = [" ".join(map(str, range(i, i + 50_000))).encode() for i in range(0, 250_000, 50_000)]
    for text in texts * 2:
        tokens.encode([text])
    assert sum(learned) == 250_000
    monkeypatch.setattr(packing, "MEMORY", 200)  # words are forgotten and learned again
    for text in ["one two  three", "", " two\tfour\x0bfive\n", "one\u00a0six two", "東京 four"] * 3:
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert tokens.encode([text.encode(), b"", text.encode()]) == [ids, b"", ids]


@pytest.mark.parametrize("frequent_words", [1 << 18, 20])
def test_class_model_base_score_and_gain(spark, frequent_words):
    names, verbs = [f"n{i}" for i in range(30)], [f"v{i}" for i in range(30)]
    rows = [(i, " ".join((names if k % 2 else verbs)[(i * 7 + k * k) % 30] for k in range(i % 40 + 20)), "s", "x", "y") for i in range(300)]
    rows += [(1000, None, "s", "x", "y"), (1001, "", "s", "x", "y"), (1002, "Never seen", "s", "x", "y"), (None, "n1 v1", "s", "x", "y"), rows[2]]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    tokens = lambda t: [*(t or "").lower().split(), None]
    training = Counter(w for i, t, *_ in rows if i is not None and zlib.crc32(str(i).encode()) % 10 for w in tokens(t))
    n, v = sum(training.values()), len(training)
    found = class_model.score(documents, classes=4, frequent_words=frequent_words).collect()
    assert len(found) == len(rows)
    by_id = {i: t for i, t, *_ in rows}
    for r in found:
        own = tokens(by_id[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(training[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((training[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own), rel_tol=1e-9)
    held = [r for r in found if r.held_out and r.n_tokens > 10]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert class_model.score(documents.limit(0)).count() == 0


def test_words_move_to_the_class_that_their_neighbours_make_likeliest():
    follows = np.log10([[0.1, 0.9], [0.9, 0.1]])  # classes take turns
    before, after = np.array([[9, 0], [0, 9], [1, 0], [0, 0]]), np.array([[9, 1], [1, 9], [0, 0], [0, 0]])
    found = class_model.likeliest_classes(before, after, np.zeros(4, dtype=np.int64), follows, np.zeros(2))
    assert found.tolist() == [1, 0, 0, 0]  # the last two have too little evidence to leave their usual class


def test_rarer_words_get_their_class_from_their_neighbours(spark):
    """Words beyond the clustered ones all end alike, so only their neighbours tell which kind they are."""
    kinds = [[f"{kind}{i}{end}" for i in range(360)] for kind, end in (("n", "aa"), ("v", "bb"))]
    rare = [[f"{kind}{i}zz" for i in range(30)] for kind in ("rn", "rv")]
    draw = random.Random(3)
    word = lambda k: draw.choice(rare[k % 2] if draw.random() < 0.02 else kinds[k % 2])
    texts = [" ".join(word(k) for k in range(100)) for _ in range(600)]
    pairs = [(rare[0][i], kinds[1][i], rare[0][i]) for i in range(30)]  # in turn, as in training
    wrong = [(rare[1][i], kinds[1][i], rare[1][i]) for i in range(30)]
    held = [i for i in range(10_000, 11_000) if zlib.crc32(str(i).encode()) % 10 == 0][:2]
    rows = [(i, t, "s", "x", "y") for i, t in enumerate(texts)]
    rows += [(i, " ".join(w for p in both for w in p[:2]), "s", "x", "y") for i, both in zip(held, (pairs, wrong))]
    found = {r.doc_id: r for r in class_model.score(spark.createDataFrame(rows, DOCUMENTS), classes=4).where(F.col("doc_id") >= 10_000).collect()}
    gain = [found[i].score - found[i].base_score for i in held]
    assert gain[0] > gain[1] + 10
