"""Approximate jobs against exact answers, and the shape of the flagship plan."""

import math

from pyspark.sql import functions as F

from cohortlens.plans import batting, lines, report
from cohortlens.operators import profiles
from support import data


def test_approx_threshold_within_rank_error(spark):
    d = data("sf0.01")
    members = profiles.cohort(report.load_profiles(spark, d)).collect()
    got = {r.most_played_position: r for r in report.approx_cohort_threshold(spark, d).collect()}
    for pos, r in got.items():
        vals = sorted(m.woba for m in members if m.most_played_position == pos)
        n = len(vals)
        k, e = math.ceil(0.25 * n), max(1, math.ceil(0.01 * n))
        lo, hi = vals[max(1, k - e) - 1], vals[min(n, k + e) - 1]
        assert r.n == n and lo <= r.threshold <= hi


def test_approx_beaten_within_one_point(spark):
    d = data("sf0.01")
    exact = {r.player_id: r for r in report.players_beaten(spark, d).collect()}
    got = {r.player_id: r for r in report.approx_players_beaten(spark, d).collect()}
    assert set(got) == set(exact)
    for pid, r in got.items():
        assert r.most_played_position == exact[pid].most_played_position
        assert abs(r.percentage - exact[pid].percentage) <= 1.0 and 0.0 <= r.percentage <= 100.0


def test_approx_distinct_players_within_two_percent(spark):
    d = data("sf0.01")
    b = spark.read.parquet(f"{d}/batting.parquet")
    exact = {r[0]: r[1] for r in b.groupBy("year_id").agg(F.countDistinct("player_id")).collect()}
    for r in batting.approx_distinct_players_per_season(spark, d).collect():
        assert abs(r.players - exact[r.year_id]) <= max(1, 0.02 * exact[r.year_id])


def test_flagship_plan_shape(spark):
    rep = report.overlooked_report(report.load_profiles(spark, data("sf0.01")))
    plan = rep._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan
    # Only the columns the report needs reach the batting scan, with NOT NULL pushed down.
    scans = [line for line in plan.splitlines() if "batting.parquet" in line]
    assert scans and all("rbi" not in s and "gidp" not in s for s in scans)
    assert all("PushedFilters: [IsNotNull(year_id)" in s for s in scans)


def test_raising_the_bar_never_adds_a_player(spark):
    rows = report.overlooked_quantile_sweep(spark, data("sf0.01"), (0.25, 0.5, 0.75, 1.0)).collect()
    by_q = {}
    for r in rows:
        by_q.setdefault(r.q, set()).add(r.player_id)
    qs = sorted(by_q)
    assert all(by_q[a] >= by_q[b] for a, b in zip(qs, qs[1:]))
    base = {r.player_id for r in report.overlooked_report(report.load_profiles(spark, data("sf0.01"))).collect()}
    assert by_q[0.25] == base


def test_report_windows_are_bucketed(spark):
    rep = report.overlooked_report(report.load_profiles(spark, data("sf0.01")))
    plan = rep._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        spec = line.split("windowspecdefinition(", 1)[1]
        keys = spec.split("specifiedwindowframe", 1)[0]
        # Every window over contender or member rows is split by value bucket;
        # only the per-bucket totals (at most 8193 rows a position) are
        # windowed by position alone, to turn totals into offsets.
        assert "__bucket" in keys or "__in_bucket" in line


def test_line_profiles_read_the_lines_once(spark):
    plan = lines.raw_line_profiles(spark, data("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "line#" in line for line in plan.splitlines()) == 1
