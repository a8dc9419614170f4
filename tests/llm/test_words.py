"""Word, line and n-gram arrays against plain Python, on random texts made up for the test."""

import random
import re

import numpy as np
import pyarrow as pa

from showstats.llm import characters, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
random.seed(4)
TEXTS = ["".join(random.choice("aAbé \n\x0b*漢") for _ in range(random.choice([0, 1, 7, 90]))) for _ in range(400)] + [None, "", " "]


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def test_words_and_hashes_match_plain_python():
    column, seen, row = pa.array(TEXTS).slice(3), {}, 3
    for first, t in words.texts(column, limit=200):
        assert first + 3 == row
        hashes = t.word_hashes()
        for i in range(len(t)):
            expected = WORD.findall(lower(TEXTS[row] or ""))
            found = hashes[t.first[i] : t.first[i + 1]]
            assert len(found) == len(expected)
            for h, w in zip(found, expected):
                assert seen.setdefault(w, h) == h
            row += 1
    assert row == len(TEXTS)
    assert len(set(seen.values())) == len(seen)


def test_lines_match_split():
    row = 0
    for _, t in words.texts(pa.array(TEXTS)):
        start, end, rows = t.lines()
        for i in range(len(t)):
            found = [t.data[a:b].tobytes().decode() for a, b, r in zip(start, end, rows) if r == i]
            assert found == [x for x in (TEXTS[row] or "").split("\n") if x]
            row += 1


def test_windows_stay_inside_documents():
    (_, t), = words.texts(pa.array(["a b c", "a b", "", "x a b c"]))
    found, first = words.windows(t.word_hashes(), t.first, 3)
    assert list(first) == [0, 5, 6]
    assert found[0] == found[2] != found[1]


def test_character_model_is_a_distribution_and_prefers_what_it_saw():
    (_, t), = words.texts(pa.array(["the cat", "the hat"] * 5))
    counts = np.bincount(characters.cells(t)[0], minlength=characters.N**4)
    model = characters.log_probabilities(counts)
    assert np.allclose(np.exp(model).reshape(-1, characters.N).sum(axis=1), 1)

    def total(text):
        (_, t), = words.texts(pa.array([text]))
        return model[characters.cells(t)[0]].sum()

    assert total("the cat") > total("tha cet") > total("zzz qqq")
