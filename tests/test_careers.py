"""Career values against their SQL, and the nearest careers against all pairs."""

import random

import pytest

from cohortlens.operators import similarity
from cohortlens.plans import careers
from cohortlens.plans.sql_text import reference_sql
from support import data, duck_for


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_values_match_reference_sql(spark, sample):
    """Sums of fractions depend on their order, so values are compared to 1e-9."""
    got = {r.player_id: r for r in careers.career_and_peak_value(spark, data(sample)).collect()}
    ref = duck_for(sample).execute(reference_sql("career_and_peak_value"))
    columns = [d[0] for d in ref.description]
    rows = {r[0]: dict(zip(columns, r, strict=True)) for r in ref.fetchall()}
    assert set(got) == set(rows)
    for player, want in rows.items():
        for c in columns:
            close = pytest.approx(want[c], rel=1e-9, abs=1e-9) if isinstance(want[c], float) else want[c]
            assert got[player][c] == close, (player, c)


@pytest.mark.parametrize("ranges", [1, 8, 64])
def test_nearest_careers_equal_those_of_all_pairs(spark, ranges):
    # Invented totals; few distinct values make ties, and one position has fewer than k members.
    draw = random.Random(3)
    names = list(similarity.POINT_COSTS)
    rows = [(f"p{k:03}", *(draw.choice((None, 0, 40, 41, 900 * (k % 7))) for _ in names)) for k in range(160)]
    batting = spark.createDataFrame(rows, "player_id string, " + ", ".join(f"{c} int" for c in names))
    positions = spark.createDataFrame([(r[0], "SS" if k % 40 == 1 else "C") for k, r in enumerate(rows)], "player_id string, pos string")
    known = similarity.career_totals(batting).join(positions, "player_id").checkpoint()
    got = similarity.most_similar(known.where("player_id < 'p030'"), known.where("player_id >= 'p030'"), "pos", 5, ranges)
    pos, want = {r.player_id: r.pos for r in positions.collect()}, []
    for a in rows[:30]:
        near = []
        for b in rows[30:]:
            if pos[a[0]] == pos[b[0]]:
                parts = sum(abs((x or 0) - (y or 0)) * (300 // similarity.POINT_COSTS[c]) for c, x, y in zip(names, a[1:], b[1:], strict=True))
                near.append((parts, b[0]))
        want += [(a[0], m, pos[a[0]], k, (300_000 - d) / 300) for k, (d, m) in enumerate(sorted(near)[:5], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
