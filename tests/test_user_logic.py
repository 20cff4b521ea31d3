"""What users bring along: folds, SQL functions and conditions on ballots; and joins with heavy keys."""

import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from cohortlens.operators import pairing
from cohortlens.operators.folding import Fold, fold_records
from cohortlens.plans import ballots, lines, sql_views
from cohortlens.sources import store
from cohortlens.sources.tables import read_table
from support import data, rows_of

# Python workers cannot import the test modules, so the folds below travel with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GAMES = {"C": "g_c", "P": "g_p", "1B": "g_1b", "2B": "g_2b", "3B": "g_3b", "SS": "g_ss", "OF": None, "DH": "g_dh"}


class PlayerProfile(Fold):
    """The profile from text lines as a fold: sums of each batting season, and games by position."""

    def __init__(self, weights, inducted):
        self.weights, self.inducted = weights, inducted

    def start(self):
        return {}, None

    def add(self, state, r):
        seasons, games = state
        if r["is_batting"]:
            one = {r["year_id"]: [r[c] or 0 for c in ("ab", "h", "doubles", "triples", "hr")]}
            return self.merge(state, (one, None))
        of = sum(r[c] or 0 for c in ("g_lf", "g_cf", "g_rf"))
        return self.merge(state, ({}, [r[c] or 0 if c else of for c in GAMES.values()]))

    def merge(self, state, other):
        seasons = dict(state[0])
        for year, counts in other[0].items():
            seasons[year] = [a + b for a, b in zip(seasons.get(year, [0] * 5), counts)]
        lists = [g for g in (state[1], other[1]) if g]
        return seasons, [sum(g) for g in zip(*lists)] if lists else None

    def finish(self, key, state):
        seasons, games = state
        if not seasons or games is None:
            return None
        num = den = 0
        for year, (ab, h, doubles, triples, hr) in seasons.items():
            if year in self.weights and ab > 0:
                w1, w2, w3, w4 = self.weights[year]
                num += w1 * (h - doubles - triples - hr) + w2 * doubles + w3 * triples + w4 * hr
                den += ab
        position = max(zip(GAMES, games), key=lambda p: p[1])[0]
        years = [y for y in seasons if y is not None]
        inducted = "Y" if key in self.inducted else "N"
        return key, position, max(years, default=None), num / (1000 * den) if den else 0.0, sum(s[0] for s in seasons.values()), inducted


def test_the_line_reducer_can_be_written_as_a_fold(spark):
    d = data("sf0.01")
    weights = {
        r.season: [int(r[c] * 1000) for c in ("w_1b", "w_2b", "w_3b", "w_hr")] for r in read_table(spark, d, "woba_weights").collect()
    }
    inducted = {r.player_id for r in read_table(spark, d, "halloffame").where("inducted = 'Y'").collect()}
    schema = "player_id string, most_played_position string, last_year int, woba double, total_ab bigint, inducted string"
    got = lines.player_record_fold(spark, d, PlayerProfile(weights, inducted), schema)
    assert rows_of(got.collect()) == rows_of(lines.raw_line_profiles(spark, d).collect())


class Total(Fold):
    def start(self):
        return 0

    def add(self, state, record):
        return state + record["n"]

    def merge(self, state, other):
        return state + other

    def finish(self, key, state):
        return key, state


def test_a_fold_of_one_heavy_key_and_null(spark):
    rows = spark.range(50_000).select(F.expr("if(id % 10 = 0, id, if(id % 10 = 1, null, 7))").alias("k"), F.lit(1).alias("n")).repartition(5)
    got = dict(fold_records(rows, "k", Total(), "k bigint, total bigint").collect())
    assert got[None] == 5000 and got[7] == 40_000 and len(got) == 5002
    assert fold_records(rows.limit(0), "k", Total(), "k bigint, total bigint").count() == 0
    with pytest.raises(PythonException):
        fold_records(rows.withColumn("n", F.lit("x")), "k", Total(), "k bigint, total bigint").collect()


@pytest.mark.parametrize("cell_rows", [3, 1000])
def test_pairs_of_heavy_keys(spark, cell_rows):
    left = [("hot", k % 7) for k in range(40)] + [("warm", 1), ("warm", 1), ("left", 0), (None, 0)] + [("wide", k) for k in range(20)]
    right = [("hot", k % 2) for k in range(25)] + [("warm", 5), ("right", 0), (None, 0), ("wide", 9)]
    got = pairing.join_pairs(spark.createDataFrame(left, "k string, a int"), spark.createDataFrame(right, "k string, b int"), "k", cell_rows)
    assert Counter(map(tuple, got.collect())) == Counter((k, a, b) for k, a in left for m, b in right if k == m and k is not None)


def test_own_functions_get_null_and_may_fail(spark):
    def halved(n):
        return None if n is None else n // 2 if n % 2 == 0 else 1 // 0

    d = data("sf0.001")
    question = "SELECT halved(n) AS h, halved(SUM(n)) AS s FROM VALUES (4), (6), (CAST(NULL AS INT)) AS t(n) GROUP BY halved(n)"
    got = sql_views.ask(spark, d, question, {"halved": (halved, "bigint")})
    assert sorted(map(tuple, got.collect()), key=str) == [(2, 2), (3, 3), (None, None)]
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        sql_views.ask(spark, d, "SELECT halved(:n)", {"halved": (halved, "bigint")}, n=3).collect()


def test_ballot_search_reads_only_the_fields_it_names(spark, tmp_path):
    d, base = data("odd"), str(tmp_path)
    got = ballots.ballot_document_search(spark, d, [{"votes": lambda v: v > 100}], base)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ballots:array<struct<votes:int>>" in plan
    careers = spark.read.parquet(store.current(spark, base) + "/careers").collect()
    expected = {r.player_id: n for r in careers if (n := sum((b.votes or 0) > 100 for b in r.ballots))}
    assert {r.player_id: r.matches for r in got.collect()} == expected
    with pytest.raises(ValueError):
        ballots.search_ballots(spark, base, [{"team": lambda v: v > 1}])
