"""Hand-built cases with odd rows: NULL counts, a season without weights, a
zero denominator, repeated rows, position ties, threshold ties and a player
with both N and Y ballots."""

from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import career, positions, profiles
from cohortlens.options import DEFAULT, TIE_ORDER_OF_FIRST
from cohortlens.sources.tables import APPEARANCES, BATTING, HALLOFFAME, WOBA_WEIGHTS, ddl

W = {
    2000: ("0.700", "0.720", "0.900", "1.250", "1.600", "2.000"),
    2001: ("0.690", "0.710", "0.880", "1.240", "1.560", "2.010"),
}


def weights(spark):
    rows = [(y, None, None, *[Decimal(x) for x in w], None, None, None, None, None) for y, w in W.items()]
    return spark.createDataFrame(rows, ddl(WOBA_WEIGHTS))


def bat(player, year, ab, h, d, t, hr, bb, ibb, hbp, sf, stint=1):
    row = dict.fromkeys([c for c, _ in BATTING])
    row.update(player_id=player, year_id=year, stint=stint, team_id="T", lg_id="L", ab=ab, h=h,
               doubles=d, triples=t, hr=hr, bb=bb, ibb=ibb, hbp=hbp, sf=sf)
    return tuple(row[c] for c, _ in BATTING)


def test_career_rate_ratio_of_sums(spark):
    rows = [
        bat("a", 2000, 500, 150, 30, 5, 20, 50, 5, 4, 6),
        bat("a", 2001, 100, 20, 0, 0, 0, 10, None, None, None),
        bat("a", 2018, 50, 10, 0, 0, 0, 0, 0, 0, 0),  # season without weights
        bat("z", 2000, 0, 0, 0, 0, 0, 0, 0, 0, 0),  # zero denominator
    ]
    b = spark.createDataFrame(rows, ddl(BATTING))
    got = {r.player_id: r for r in career.career_rates(b, weights(spark)).collect()}
    # 229.88 / 665, exact then rounded once to double
    assert got["a"].woba == float(Fraction(22988, 66500))
    assert (got["a"].total_ab, got["a"].last_year) == (600, 2001)
    assert got["z"].woba == 0.0
    nulls = {r.player_id: r.woba for r in career.career_rates(b, weights(spark), zero_rate=None).collect()}
    assert nulls["z"] is None


def test_splitting_a_stint_changes_nothing(spark):
    whole = [bat("a", 2000, 500, 150, 30, 5, 20, 50, 5, 4, 6)]
    split = [bat("a", 2000, 300, 90, 10, 5, 10, 30, 5, 4, 0, 1), bat("a", 2000, 200, 60, 20, 0, 10, 20, 0, 0, 6, 2)]
    w = weights(spark)
    one = career.career_rates(spark.createDataFrame(whole, ddl(BATTING)), w).collect()
    two = career.career_rates(spark.createDataFrame(split, ddl(BATTING)), w).collect()
    assert one == two


def test_null_term_drops_only_that_term(spark):
    # h is NULL: the row's numerator is dropped, its denominator still counts.
    rows = [bat("a", 2000, 100, None, 0, 0, 0, 10, 0, 0, 0), bat("a", 2000, 100, 30, 0, 0, 0, 0, 0, 0, 0)]
    got = career.career_rates(spark.createDataFrame(rows, ddl(BATTING)), weights(spark)).first()
    assert got.woba == float(Fraction(27, 210))


def app(player, **games):
    row = dict.fromkeys([c for c, _ in APPEARANCES])
    row.update(player_id=player, year_id=2000, team_id="T", lg_id="L")
    for k, v in games.items():
        row[f"g_{k}"] = v
    return tuple(row[c] for c, _ in APPEARANCES)


@pytest.mark.parametrize(
    "games, default, of_first, outfield_total",
    [
        (dict(c=50, **{"1b": 50}), "C", "C", "C"),
        (dict(dh=40, lf=40, cf=0, rf=0), "DH", "OF", "DH"),
        (dict(**{"1b": 25}, lf=15, rf=15, cf=0, of=20), "OF", "OF", "1B"),
        (dict(ss=10, dh=None), "SS", "SS", "SS"),
        (dict(), "C", "C", "C"),
    ],
)
def test_primary_position_ties(spark, games, default, of_first, outfield_total):
    a = spark.createDataFrame([app("p", **games), app("p", **games)], ddl(APPEARANCES))  # repeated row
    pick = lambda tot, order: positions.primary_position(tot, order).first().most_played_position
    assert pick(positions.position_totals(a), DEFAULT.tie_order) == default
    assert pick(positions.position_totals(a), TIE_ORDER_OF_FIRST) == of_first
    assert pick(positions.position_totals(a, "total"), DEFAULT.tie_order) == outfield_total


def prof_rows(spark, rows):
    schema = ("player_id string, most_played_position string, games bigint, last_year int, woba double, "
              "total_ab bigint, inducted boolean, member boolean")
    return spark.createDataFrame(rows, schema)


COHORT = [(f"m{i}", "C", 10, 2000, w, 3000, True, True) for i, w in enumerate([0.30, 0.32, 0.34, 0.36])]
CASES = [
    ("b", "C", 10, 2000, 0.32, 5000, False, False),   # equals the threshold
    ("c", "C", 10, 2016, 0.33, 4001, False, False),
    ("d", "C", 10, 2000, 0.34, 5000, False, False),   # ties a member: not beaten
    ("e", "C", 10, 2000, 0.40, 5000, False, False),
    ("f", "C", 10, 2000, 0.40, 4000, False, False),   # at-bat floor
    ("g", "C", 10, 2017, 0.40, 5000, False, False),   # cutoff
    ("h", "C", 10, 2000, 0.38, 5000, True, True),     # N and Y ballots: a member
    ("i", "SS", 10, 2000, 0.40, 5000, False, False),  # empty cohort
    ("j", "P", 10, 2000, 0.40, 5000, False, False),   # position not reported
]


def test_threshold_and_percentage(spark):
    rep = {r.player_id: r.percentage for r in profiles.report(prof_rows(spark, COHORT + CASES)).collect()}
    assert rep == {"c": 40.0, "d": 40.0, "e": 100.0}


def test_category_cohort(spark):
    # h was inducted only as a manager: with a player-only cohort it is no member,
    # yet it is inducted, so never a candidate.
    rows = COHORT + [r if r[0] != "h" else (*r[:6], True, False) for r in CASES]
    opts = DEFAULT.with_(cohort_category="Player")
    rep = {r.player_id: r.percentage for r in profiles.report(prof_rows(spark, rows), opts).collect()}
    assert rep == {"b": 25.0, "c": 50.0, "d": 50.0, "e": 100.0}


def test_ballot_flags(spark):
    rows = [("x", 2000, "BBWAA", None, None, None, "N", "Player", None),
            ("x", 2001, "BBWAA", None, None, None, "Y", "Player", None),
            ("x", 2001, "BBWAA", None, None, None, "Y", "Player", None),  # repeated row
            ("y", 2001, "Veterans", None, None, None, "Y", "Manager", None),
            ("w", 2001, "BBWAA", None, None, None, "y", "Player", None)]  # lower case is no induction
    from cohortlens.operators import ballots

    hof = spark.createDataFrame(rows, ddl(HALLOFFAME))
    flags = {r.player_id: (r.inducted, r.member) for r in ballots.induction_flags(hof, "Player").collect()}
    assert flags == {"x": (True, True), "y": (True, False), "w": (False, False)}
