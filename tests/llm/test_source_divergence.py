import re
from collections import Counter, defaultdict

import pytest

from showstats.llm.source_divergence import departures

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, value long"

# Texts made up for the test: shared and own terms, ties, digits, upper case, empty and null ones.
ROWS = [
    (1, "red green Green blue", "en", "a", 0), (2, "red 1green2blue", "en", "a", 0), (3, "RED,green", "en", "b", 0),
    (4, "blue red red red", "en", "b", 0), (5, "green blue Éclair", "en", "c", 0), (6, "éclair", "en", None, 0),
    (7, None, "en", "d", 0), (8, "", "en", "e", 0), (9, "rot rot rot", "de", "a", 0), (10, "rot", "de", "b", 0),
    (11, "one", None, "a", 0), (11, "one", None, "a", 0), (11, "one", None, "b", 0), (12, "white " * 5000, "en", "a", 0),
    (13, "Éclair white", "en", "b", 0), (14, "white éclair Éclair", "en", "c", 0),
]


def expected(rows, least_docs=3, top=200):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        found = Counter(TERM.findall((text or "").translate(LOWER)))
        lang, source = lang or "", source or ""
        sources[lang].add(source)
        docs[lang].update(found.keys())
        for key in ((lang,), (lang, source)):
            counts[key].update(found)
    out = set()
    for lang, names in sources.items():
        terms = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(key):
            total = sum(counts[key][t] for t in terms)
            return {t: 1 + 10**9 * (counts[key][t] + 1) // (total + len(terms)) for t in terms}

        q, p = shares((lang,)), {s: shares((lang, s)) for s in names}
        apart = lambda a, b: (a - b) ** 2 // b
        for s in names:
            pairs = [(o, sum(apart(p[s][t], p[o][t]) for t in terms)) for o in names if o != s]
            own = [(t, apart(p[s][t], q[t])) for t in terms if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", own)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                items = items[:top] if part == "term" else items
                out |= {(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(items)}
    return out


def found(spark, rows, **options):
    result = [tuple(r) for r in departures(spark.createDataFrame(rows, SCHEMA), **options).collect()]
    assert len(result) == len(set(result))
    return set(result)


@pytest.mark.parametrize("options", [{}, {"least_docs": 1}, {"least_docs": 1, "top": 2}])
def test_equals_plain_computation(spark, options):
    assert found(spark, ROWS, **options) == expected(ROWS, **options)


def test_without_kept_terms_all_pairs_are_equal(spark):
    rows = [(1, "one", "en", "a", 0), (2, "two", "en", "b", 0)]
    assert found(spark, rows) == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}


def test_empty_table(spark):
    assert found(spark, []) == set()
