"""URL filter, quality rules, classifiers and toxicity on small tables made up for the test."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from showstats.llm import characters, labelled, quality_classifier, quality_rules, toxicity, url_filter, words

RULES = [url_filter.Rule("net/", False), url_filter.Rule("example.net/en/", True), url_filter.Rule("org/fr/", True)]
DOCUMENTS = "doc_id long, text string, score string, label int"


def test_url_rules_and_odd_urls(spark):
    urls = {
        1: "http://A.Example.NET/en/x?q#z", 2: "https://example.net/fr/1", 3: "http://x.org/fr/a", 4: None, 5: "no scheme/en",
        6: "http://notexample.net/en/1", 7: "http://h.com?x=://y", 8: "", 9: "http://net", 10: "http://x.org/de/a",
    }
    pages = spark.createDataFrame([(k, u, "extra") for k, u in urls.items()] * 2, "page_id long, url string, score string")
    found = {r.page_id: r for r in url_filter.judge(pages, RULES).collect()}
    assert url_filter.judge(pages, RULES).count() == 20
    assert [(found[i].host, found[i].path, found[i].rule) for i in (1, 2, 3, 4, 5, 6, 7, 9)] == [
        ("a.example.net", "/en/x", "example.net/en/"), ("example.net", "/fr/1", "net/"), ("x.org", "/fr/a", "org/fr/"),
        ("", "", None), ("", "", None), ("notexample.net", "/en/1", "net/"), ("h.com", "", None), ("net", "", None),
    ]
    assert [found[i].verdict for i in (1, 2, 3)] == ["allow", "block", "allow"]
    assert {r.verdict for r in found.values()} <= {"allow", "block"}
    assert url_filter.judge(pages.limit(0), RULES).count() == 0


def test_url_model_follows_its_examples(spark):
    rows = [(i, f"http://{'good' if i % 2 else 'bad'}{i}.{'org/fr' if i % 2 else 'net/xx'}/{i}") for i in range(300)]
    rows += [(1000, "http://good7.com/fr/5"), (1001, "http://bad8.com/xx/5")]
    found = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert (found[1000].rule, found[1000].verdict, found[1001].verdict) == (None, "allow", "block")


def brute_statistics(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    inside = {i + k for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for k in range(8)}
    lines = Counter(x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(n - 1 for n in lines.values()), len(inside)


def test_text_statistics_match_plain_python(spark):
    made_up = [None, "", " \n", "a", "é b\n\né b\né  b\n<#>", "a b c d e f g h " * 3, "w " * 4000, "x y\n" * 40 + "z"]
    rows = [(i, t, "s", 1) for i, t in enumerate(made_up)] * 2
    model = quality_rules.RatioModel(np.zeros(1 << quality_rules.BITS), -np.inf)
    found = quality_rules.judge(spark.createDataFrame(rows, DOCUMENTS), model).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r[c] for c in quality_rules.STATISTICS) == brute_statistics(made_up[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed)


@pytest.fixture(scope="module")
def marked(spark):
    """Clean prose, and documents with junk signs (quality 0) or rude words (toxic 1), all made up."""
    import random

    draw = random.Random(3)
    word = lambda: "".join(draw.choice(["ka", "lo", "mi", "tu", "ser", "vi"]) for _ in range(draw.randint(1, 3)))
    rows, labels = [], []
    for i in range(900):
        text = [word() for _ in range(60)]
        junk, rude = i % 4 == 0, i % 5 == 0
        if junk:
            text = [w + "$$%%" for w in text]
        if rude:
            text[draw.randrange(60)] = draw.choice(["blockhead", "nitwit"])
        rows.append((i, " ".join(text), "s", 1))
        labels.append((i, int(not junk), int(rude)))
    rows += [(None, "ka lo mi", "s", 1), (5000, None, "s", 1), (5001, "", "s", 1), rows[3]]
    labels += [(None, 1, 1), (4, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS).cache(), spark.createDataFrame(labels, "doc_id long, quality int, toxic int").cache()


def held_out_accuracy(found, labels, column):
    truth = {r.doc_id: r[column] for r in labels.where(f"{column} is not null").collect()}
    held = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(held) > 100
    return sum(r.predicted == truth[r.doc_id] for r in held) / len(held)


def test_quality_classifier_on_held_out_rows(marked):
    documents, labels = marked
    found = quality_classifier.score(documents, quality_classifier.fit(documents, labels)).collect()
    assert len(found) == documents.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    assert held_out_accuracy(found, labels, "quality") > 0.95


def test_classifiers_without_labels_give_constant_scores(marked):
    documents, labels = marked
    for module in (quality_classifier, toxicity):
        found = module.score(documents, module.fit(documents, labels.limit(0))).collect()
        assert len({r.score for r in found}) == 1


def test_quality_ratio_drops_junk_and_keeps_prose(marked):
    documents, labels = marked
    found = quality_rules.judge(documents, quality_rules.fit(documents, labels)).join(labels, "doc_id").where("n_words >= 20").collect()
    right = sum(r.kept == bool(r.quality) for r in found if r.quality is not None)
    assert right > 0.95 * len(found)


def test_toxicity_sees_through_disguises(spark, marked):
    documents, labels = marked
    model = toxicity.fit(documents, labels)
    assert held_out_accuracy(toxicity.score(documents, model).collect(), labels, "toxic") > 0.97
    made_up = ["ka n1tw1t lo", "n i t w i t", "ka n.i.t.w.i.t", "NITWIIIIT!!", "bl0ckh3ad", "nitwit%%", "kalo mitu 1234", "n i c e", "", None]
    rows = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    found = [r.predicted for r in toxicity.score(rows, model).orderBy("doc_id").collect()]
    assert found == [1] * 6 + [0] * 4
    assert toxicity.without_toxic(rows, model).columns == ["doc_id", "text"]
    assert toxicity.without_toxic(rows, model).count() == 4


def test_quality_ratios_count_every_trusted_document(marked):
    documents, labels = marked
    trusted = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    model = quality_rules.fit(trusted, trusted.selectExpr("doc_id", "1 as quality"))
    assert np.allclose(model.ratios, 0)  # the trusted documents are the corpus


def test_toxicity_learns_from_every_labelled_document(spark):
    """Many short texts; each of 60 rude words, all made up, is in three of them."""
    import zlib

    learned = [i for i in range(13000) if zlib.crc32(str(i).encode()) % 3 != 1]
    rude = {i: f"{'abcdefghij'[k % 10]}{'klmnop'[k // 10]}rude" for k in range(60) for i in learned[k * 140 : k * 140 + 3]}
    documents = spark.createDataFrame([(i, f"ka lo {rude.get(i, 'mi')}") for i in range(13000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in rude)) for i in range(13000)], "doc_id long, toxic int")
    assert set(rude.values()) <= set(toxicity.fit(documents, labels).shares)


def test_character_model_counts_unlabelled_documents(spark, marked):
    made_up = ["ka lo mi", "tu ka", None]
    documents = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    (_, t), = words.texts(pa.array(made_up))
    counts = np.bincount(characters.cells(t)[0], minlength=characters.N**4)
    assert np.allclose(toxicity.fit(documents, marked[1].limit(0)).characters, characters.log_probabilities(counts))


def test_toxicity_finds_short_split_and_accented_disguises():
    """Rude words, all made up for the test but for their disguises."""
    shares = {"nit": 0.95, "nitwit": 0.95, "oass": 0.95, "nétwit": 0.95}
    model = toxicity.ToxicityModel(shares, 0.1, np.full(characters.N**4, -1.0))
    made_up = ["ka ni+ lo", "oa$$", "ni+, ka", "nit wit", "ka ni tw it lo", "oas s", "n i t", "n é t w i t", "ka lo mi", "n i c e", "ni ka", "a + b"]
    (_, t), = words.texts(pa.array(made_up))
    assert [int(s > 0.7) for s in model.scores(t)] == [1] * 8 + [0] * 4


def test_folds_follow_the_id_as_text(spark):
    import zlib

    rows = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", labelled.fold("doc_id", 7).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.doc_id).encode()) % 7 for r in rows)


def kept_files(spark):
    """Parquet files in the shared checkpoint folder."""
    folder = spark.conf.get("spark.checkpoint.dir").removeprefix("file://")
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_labels_meet_texts_without_being_sent_whole_to_every_task(marked, capsys):
    labelled.training_rows(*marked, "quality").explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_quality_classifier_keeps_only_texts_that_give_weights(spark, marked):
    documents, labels = marked
    before = kept_files(spark)
    quality_classifier.fit(documents, labels)
    found = spark.read.parquet(*(kept_files(spark) - before))
    assert found.count() > 300
    assert found.where((labelled.part("doc_id", 4) == 3) | (labelled.fold("doc_id", 4) == 2)).isEmpty()


def test_quality_rules_keep_no_copy_of_the_texts(spark, marked):
    before = kept_files(spark)
    quality_rules.fit(*marked)
    assert kept_files(spark) == before


def test_toxicity_gets_its_labels_by_id_without_sending_them_whole(marked, monkeypatch, capsys):
    monkeypatch.setattr(toxicity, "stored", lambda spark, rows, name: rows.explain() or rows)
    toxicity.fit(*marked)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
