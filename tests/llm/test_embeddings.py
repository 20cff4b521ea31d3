"""Linked embeddings against comparing every pair."""

import numpy as np

from cohortlens.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def plain_links(rows, threshold):
    """Whether each two rows are linked."""

    def unit(v):
        if v is None or not v or None in v or not np.isfinite(v).all() or not any(v):
            return None
        return np.array(v, float) / np.linalg.norm(v)

    units = [unit(v) if k is not None and label is not None else None for k, v, label, _ in rows]

    def near(a, b):
        u, v = units[a], units[b]
        return a != b and u is not None and v is not None and rows[a][2] == rows[b][2] and len(u) == len(v) and u @ v >= threshold

    return np.array([[near(a, b) for b in range(len(rows))] for a in range(len(rows))])


def some_rows():
    """Lone vectors, chains, a group larger than a neighbour list, exact and scaled copies, and odd rows."""
    r = np.random.default_rng(6)

    def floats(v):
        return np.asarray(v, np.float32).tolist()

    vectors = [floats(r.normal(size=12)) for _ in range(120)]
    centre, turn = r.normal(size=12), r.normal(size=12)
    vectors += [floats(centre + 0.05 * r.normal(size=12)) for _ in range(60)]
    vectors += [floats(np.cos(a) * centre + np.sin(a) * turn) for a in np.arange(0, 3, 0.2)]
    vectors += [vectors[3]] * 40 + [floats(4 * np.array(vectors[4]))]
    rows = [(1000 - k, v, k % 2, "x") for k, v in enumerate(vectors)]
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 12, [1.0, None], [inf, 1.0], [nan, 1.0], [1.0, 2.0], [2.0, 4.0]]
    rows += [(2000 + k, v, 1, None) for k, v in enumerate(odd)]
    return rows + [(3000, vectors[0], None, "x"), (None, vectors[0], 0, "x"), rows[5], rows[5]]


def test_links_match_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 20)
    rows = some_rows()
    linked = plain_links(rows, 0.93)
    assert linked.sum(axis=1).max() > 3 * embeddings.NEIGHBOURS
    group = [k if k is not None else -1 for k, *_ in rows]
    for _ in rows:
        group = [min([group[a], *(group[b] for b in np.flatnonzero(linked[a]))]) for a in range(len(rows))]
    expected = [(k, int(n), None if k is None else g, k is None or k == g) for (k, *_), n, g in zip(rows, linked.sum(axis=1), group)]
    got = embeddings.near_duplicates(spark.createDataFrame(rows, SCHEMA), 0.93)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_no_rows(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], SCHEMA), 0.93).count() == 0
