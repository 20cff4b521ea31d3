"""Laws the jobs must satisfy on real samples, checked directly."""

from pyspark.sql import functions as F

from cohortlens.operators import career, profiles, ranking
from cohortlens.plans import batting, report
from cohortlens.sources.tables import read_inputs
from support import data, rows_of


def test_partition_count_does_not_change_results(spark):
    b, a, h, w = read_inputs(spark, data("odd"), "batting", "appearances", "halloffame", "woba_weights")
    one = profiles.report(profiles.profiles(b.repartition(1), a.repartition(1), h, w)).collect()
    many = profiles.report(profiles.profiles(b.repartition(7, "year_id"), a.repartition(5), h.repartition(3), w)).collect()
    assert rows_of(one) == rows_of(many)


def test_career_from_seasons_equals_ratio_of_sums(spark):
    d = data("sf0.01")
    b, w = read_inputs(spark, d, "batting", "woba_weights")
    seasons = career.season_rates(b, w)
    # Players with a zero-denominator season that carries a numerator differ by design.
    odd = seasons.where((F.col("den") == 0) & (F.col("num_m") != 0)).select("player_id").distinct()
    left = batting.career_from_seasons(spark, d).join(odd, "player_id", "left_anti")
    right = batting.career_woba(spark, d).select("player_id", "woba").join(odd, "player_id", "left_anti")
    assert rows_of(left.collect()) == rows_of(right.collect())


def test_pairs_per_candidate_equal_beaten(spark):
    d = data("sf0.01")
    pairs = report.candidate_cohort_pairs(spark, d).groupBy("candidate_id").count()
    beaten = report.players_beaten(spark, d).select(F.col("player_id").alias("candidate_id"), "beaten")
    got = {r.candidate_id: r["count"] for r in pairs.collect()}
    want = {r.candidate_id: r.beaten for r in beaten.collect()}
    assert got == want


def test_beaten_reaches_the_rank(spark):
    for r in report.players_beaten(spark, data("sf0.01")).collect():
        assert r.beaten >= -(-r.n // 4)


def test_no_inductee_is_reported(spark):
    d = data("odd")
    rep = report.overlooked_report(report.load_profiles(spark, d))
    hof = spark.read.parquet(f"{d}/halloffame.parquet").where(F.col("inducted") == "Y").select("player_id")
    assert rep.join(hof, "player_id", "left_semi").count() == 0


def test_order_statistic_equals_percentile_disc(spark):
    members = profiles.cohort(report.load_profiles(spark, data("sf0.01")))
    counts = ranking.members_below(
        members.select("most_played_position", "woba", F.lit(True).alias("m")), "most_played_position", "woba", "m"
    )
    ours = {r.most_played_position: r.woba for r in ranking.order_statistic(counts, "most_played_position", "woba", 0.25).collect()}
    disc = members.groupBy("most_played_position").agg(
        F.expr("percentile_disc(0.25) WITHIN GROUP (ORDER BY woba)").alias("t")
    )
    assert ours == {r.most_played_position: r.t for r in disc.collect()}
