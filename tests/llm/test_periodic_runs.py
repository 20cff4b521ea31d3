"""Lyndon words, runs and collapsed texts against plain versions."""

import random

import numpy as np

from cohortlens.llm import periodic_runs
from rows import ODD, documents, prose


def plain_lyndon_array(w):
    """The longest stretch from each place that is smaller than all its proper suffixes."""
    n = len(w)
    return [max(e - i for e in range(i + 1, n + 1) if all(w[i:e] < w[k:e] for k in range(i + 1, e))) for i in range(n)]


def plain_runs(w, min_words, min_exponent):
    out = []
    for q in range(1, len(w)):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            size, part = j - i + q, w[i : j + q]
            smallest = all(part[p:] != part[:-p] for p in range(1, q))
            if j > i and size >= max(min_words, min_exponent * q) and smallest:
                out.append((i, size, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_lyndon_words_of_short_sequences():
    r = random.Random(1)
    for _ in range(500):
        w = [r.randrange(r.choice((1, 2, 4))) for _ in range(r.randint(1, 13))]
        assert periodic_runs.lyndon_array(w) == plain_lyndon_array(w)


def test_runs_of_short_sequences():
    r = random.Random(2)
    for _ in range(300):
        w = [r.randrange(2) for _ in range(r.randint(0, 15))] + [r.randrange(3) for _ in range(r.randint(1, 9))] * r.randint(1, 6)
        for limits in ((2, 2), (9, 3), (24, 3)):
            got = periodic_runs.runs(np.array(w, np.uint64) + np.uint64(9), *limits)
            assert [tuple(x) for x in got.tolist()] == plain_runs(w, *limits)


def test_runs_leave_one_period(spark):
    line = prose(40, 9)
    texts = [
        *ODD,
        " ".join([line] * 5),
        f"{prose(41, 50)} {' '.join([line] * 4)} {line[:20]} {prose(42, 50)} {'la ' * 30}\n{'la la le ' * 10}",
        f"{prose(43, 3000)} " * 3,
        " ".join([line] * 2),
    ]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs.union(docs.limit(3))).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        w = [x for x in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if x]
        if len(w) < 5000:
            expected = plain_runs(w, 24, 3)
            gone = {i for start, size, q in expected for i in range(start + q, start + size)}
            assert [tuple(r) for r in got[k].runs] == expected
            assert (got[k].n_words, got[k].text) == (len(w), " ".join(x for i, x in enumerate(w) if i not in gone))
    assert got[len(ODD)].text == line
    assert [tuple(r) for r in got[len(ODD) + 2].runs] == [(0, 9000, 3000)]


def test_no_rows(spark):
    assert periodic_runs.collapse_runs(documents(spark, ["x"]).limit(0)).count() == 0
