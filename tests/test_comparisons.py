"""Laws of the comparison jobs, the strict document load, SQL questions and the exact mean, on rows built here."""

from fractions import Fraction

from cohortlens.functions import rates
from cohortlens.plans import comparisons, report, sql_views
from pyspark.sql import functions as F
from support import data


def test_exact_mean_is_rounded_once(spark):
    values = [0.1, 0.2, 0.30000000000000004, 1 / 3, 2.0**-60 / 3, 0.0, -0.7]
    rows = spark.createDataFrame([(v,) for v in values * 3], "v double").repartition(5)
    got = rows.agg(rates.exact_mean(F.col("v")).alias("m")).first().m
    assert got == float(sum(map(Fraction, values)) / len(values))


def test_cohort_mean_is_the_exact_mean_of_the_members(spark):
    members = {}
    for r in report.hof_cohort(spark, data("sf0.01")).collect():
        members.setdefault(r.most_played_position, []).append(Fraction(r.woba))
    got = {r.most_played_position: r.mean_woba for r in report.cohort_summary(spark, data("sf0.01")).collect()}
    assert got == {p: float(sum(v) / len(v)) for p, v in members.items()}


def test_an_empty_release_changes_nothing(spark, tmp_path):
    source = data("sf0.001")
    for name in ("batting", "appearances", "halloffame", "woba_weights"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{source}/batting_updates.parquet").limit(0).write.parquet(f"{tmp_path}/batting_updates.parquet")
    assert comparisons.release_impact(spark, str(tmp_path)).isEmpty()


def test_later_induction_is_never_before_the_cutoff(spark):
    rows = comparisons.report_backtest(spark, data("sf0.01"), (1980, 2000)).collect()
    assert {r.cutoff for r in rows} <= {1980, 2000}
    assert rows and all(r.inducted_later is None or r.inducted_later >= r.cutoff for r in rows)


def test_values_of_a_question_are_never_sql(spark):
    text = "x' OR '1'='1"  # made up: would match every row if it were pasted into the text
    q = "SELECT :who AS who, COUNT(*) AS n FROM batting WHERE player_id = :who"
    row = sql_views.ask(spark, data("sf0.001"), q, who=text).first()
    assert (row.who, row.n) == (text, 0)


def test_questions_can_call_the_rate_on_sums(spark):
    q = "SELECT woba_rate(SUM(num_m), SUM(den)) AS woba, woba_rate(0, 0) AS none, share_pct(1, 4) AS share FROM rate_terms"
    row = sql_views.ask(spark, data("sf0.001"), q).first()
    assert 0.2 < row.woba < 0.5 and row.none == 0.0 and row.share == 25.0
