"""Near duplicates, repeated passages and benchmark items against brute force."""

from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cohortlens.llm import decontamination, repeats, simhash
from cohortlens.llm.components import connected_components
from rows import ODD, documents, prose


def swapped(text, *places):
    words = text.split()
    for p in places:
        words[p] = "changed"
    return " ".join(words)


BASE = prose(5, 400)
TEXTS = ODD + [BASE, swapped(BASE, 7), swapped(BASE, 7, 200), BASE.upper(), prose(6, 400), prose(7, 3)]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    values = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


@pytest.mark.parametrize("tile_rows", [50_000, 2])
def test_near_duplicates_match_all_pairs(spark, tile_rows, monkeypatch):
    monkeypatch.setattr(simhash.links, "__defaults__", (tile_rows,))
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, TEXTS), 4, 12).collect()}
    prints = np.array([plain_fingerprint(t) for t in TEXTS], np.uint64)
    assert [got[k].fingerprint for k in range(len(TEXTS))] == prints.view(np.int64).tolist()
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a in range(len(TEXTS)):
            near = np.flatnonzero(np.bitwise_count(prints ^ prints[a]) <= 12)
            low = min(group[b] for b in near)
            for b in near:
                group[b] = low
    assert [got[k].component_id for k in range(len(TEXTS))] == group


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [BASE, BASE, prose(6, 400)])
    docs = docs.union(docs.limit(1)).union(spark.createDataFrame([(None, BASE, "x", None)], docs.schema))
    kept = simhash.without_copies(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 0), (False, 2), (True, 0)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 99)], "a long, b long")
    got = dict(connected_components(links).distinct().collect())
    assert got == {k: 0 for k in range(61)} | {99: 99, 100: 99}


def test_repeated_passages_match_plain_counting(spark):
    shared = prose(8, 60)
    texts = [*TEXTS, f"{prose(9, 50)} {shared} {prose(10, 50)}", f"{shared} {prose(11, 80)}", "la " * 90, prose(12, 34), prose(12, 34)]
    window, seen = 35, Counter()
    words = [(t or "").encode().split() for t in texts]
    for w in words:
        seen.update(tuple(w[k : k + window]) for k in range(len(w) - window + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    for k, w in enumerate(words):
        cut = {p for s in range(len(w) - window + 1) if seen[tuple(w[s : s + window])] > 1 for p in range(s, s + window)}
        kept = b" ".join(x for p, x in enumerate(w) if p not in cut).decode()
        assert (got[k].n_words, got[k].n_removed, got[k].text) == (len(w), len(cut), kept)


def test_exact_and_edited_benchmark_items_are_found(spark):
    items = [prose(20, 30), prose(21, 30), None, "", "two words"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [
        *ODD,
        f"{prose(30, 100)} {items[0].upper()}! {prose(31, 100)}",
        f"{prose(32, 100)} {swapped(items[1], 4, 11, 19, 26)} {prose(33, 100)}",
        f"{prose(34, 100)} {' '.join(items[0].split()[:8])} {prose(35, 100)}",
    ]
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.contaminated(docs, benchmark).collect()}
    assert set(found) == {(len(ODD), 0), (len(ODD) + 1, 1)}
    assert found[len(ODD), 0] == 1 and 0.6 <= found[len(ODD) + 1, 1] < 1
    clean = decontamination.without_items(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [*range(len(ODD)), len(ODD) + 2]


@pytest.mark.parametrize("copies", [5, 11, 60])
def test_an_edited_item_is_found_however_often_it_stands(spark, copies):
    item = prose(50, 30)
    edited = swapped(item, *range(4, 30, 5))
    texts = [f"{prose(100 + k, 40)} {edited} {prose(200 + k, 40)}" for k in range(copies)] + [prose(99, 300)]
    benchmark = spark.createDataFrame([(7, item), (8, prose(51, 30))], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    words = [t.split() for t in texts]
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, 7) for k in range(copies)]
    # As good as aligning the item with every whole text.
    hashed = [np.array([hash(w) for w in t]) for t in words]
    for r in found:
        assert r.similarity == pytest.approx(decontamination.similarity(np.array([hash(w) for w in item.split()]), hashed[r.doc_id]))


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert simhash.near_duplicates(none, 4, 4).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert decontamination.contaminated(none, spark.createDataFrame([(1, "a b c d")], "item_id long, text string")).count() == 0
