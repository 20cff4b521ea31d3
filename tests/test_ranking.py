"""The bucketed ranking operators against brute force on made-up values with
ties, NULLs, an empty group and a hot repeated value, with few buckets so
that bucket edges are crossed."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import ranking


def sample_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for g in ("A", "B", "C"):
        for i in range(150):
            v = round(rnd.uniform(0.1, 0.5), 2)  # coarse values: many ties
            rows.append((g, f"{g}{i:03d}", v, rnd.random() < 0.3))
    rows += [("A", f"hot{i}", 0.25, i % 2 == 0) for i in range(60)]  # one hot value
    rows += [("A", "nul", None, True)]
    rows += [("D", f"D{i}", 0.3, False) for i in range(5)]  # group without members
    return rows


SCHEMA = "g string, id string, v double, m boolean"


@pytest.mark.parametrize("buckets, width", [(2, None), (4, None), (64, None), (64, 0.05), (64, 1 / 1024)])
def test_members_below_brute_force(spark, buckets, width):
    rows = sample_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    counted = ranking.members_below(df, "g", "v", "m", buckets, width=width, span=6)
    got = {(r.g, r.v): (r.at, r.below, r.n) for r in counted.collect()}
    members = [(g, v) for g, _, v, m in rows if m and v is not None]
    for (g, v), (at, below, n) in got.items():
        assert at == sum(1 for mg, mv in members if mg == g and mv == v)
        assert below == sum(1 for mg, mv in members if mg == g and mv < v)
        assert n == sum(1 for mg, _ in members if mg == g)
    assert set(got) == {(g, v) for g, _, v, _ in rows if v is not None}


@pytest.mark.parametrize("q", [0.25, 0.5, 1.0])
def test_order_statistic_brute_force(spark, q):
    rows = sample_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    counts = ranking.members_below(df, "g", "v", "m", 4)
    got = {r.g: (r.n, r.k, r.v) for r in ranking.order_statistic(counts, "g", "v", q).collect()}
    for g in ("A", "B", "C"):
        vals = sorted(v for gg, _, v, m in rows if gg == g and m and v is not None)
        k = math.ceil(q * len(vals))
        assert got[g] == (len(vals), k, vals[k - 1])
    assert "D" not in got


@pytest.mark.parametrize("width, prefix", [(None, 2), (0.05, 1), (0.05, 4)])
def test_rank_members_brute_force(spark, width, prefix):
    rows = [r for r in sample_rows() if r[3] and r[2] is not None]
    df = spark.createDataFrame(rows, SCHEMA)
    ranked = ranking.rank_members(df, "g", "v", "id", 4, width=width, span=6, prefix=prefix)
    got = {r.id: r.rank for r in ranked.collect()}
    for g in ("A", "B", "C"):
        ordered = sorted((v, i) for gg, i, v, _ in rows if gg == g)
        for rank, (_, i) in enumerate(ordered, start=1):
            assert got[i] == rank


def test_pairs_below_brute_force(spark):
    rows = sample_rows()
    members = [(g, i, v) for g, i, v, m in rows if m and v is not None]
    cands = [(g, i, v) for g, i, v, m in rows if not m and v is not None]
    mdf = spark.createDataFrame(members, "g string, member_id string, v double")
    cdf = spark.createDataFrame(cands, "g string, cand_id string, v double")
    got = sorted((r.cand_id, r.member_id) for r in ranking.pairs_below(cdf, mdf, "g", "v", 4).collect())
    want = sorted((ci, mi) for cg, ci, cv in cands for mg, mi, mv in members if cg == mg and mv < cv)
    assert got == want


def test_pairs_are_dealt_by_their_number(spark):
    members = spark.range(300).select(F.lit("A").alias("g"), F.col("id").alias("member_id"), (F.col("id") / 1000).alias("v"))
    rows = spark.range(400).select(F.lit("A").alias("g"), F.col("id").alias("cand_id"), (F.col("id") / 400 + 1).alias("v"))
    pairs = ranking.pairs_below(rows, members, "g", "v", 4, task_pairs=6_000)
    assert pairs.distinct().count() == pairs.count() == 300 * 400
    by_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert max(by_task) <= 300 * 400 / 3


def test_no_cartesian_or_nested_loop(spark):
    df = spark.createDataFrame(sample_rows(), SCHEMA)
    plan = ranking.members_below(df, "g", "v", "m")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
