"""Second opinions on the report: careers by value, by pace and by their likeness to inducted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import rates
from cohortlens.operators import career, profiles, ranking, similarity
from cohortlens.options import DEFAULT
from cohortlens.plans import report
from cohortlens.sources import store
from cohortlens.sources.tables import read_inputs, read_table

PEAK_SEASONS = 7
SIMILAR_MEMBERS = 10
# Rates through k seasons are ranked in ranges of this width, for each position and k.
PACE_WIDTH, PACE_SPAN = 1.0 / 64, 256


def _season_sums(spark: SparkSession, input_dir: str) -> DataFrame:
    """``player_id, year_id, num_m, den`` of each weighted season, stints merged."""
    batting, weights = read_inputs(spark, input_dir, "batting", "woba_weights")
    return career.season_rates(batting, weights).select("player_id", "year_id", "num_m", "den")


def career_and_peak_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each career's batting value in wins above an average hitter, in all and at its peak.

    The score is the mean of the career's value and that of its seven best seasons;
    cohort_score is the mean score of the inducted players at the position, NULL where
    there are none.  A season whose weights give no value of a win counts 0.
    """
    league = read_table(spark, input_dir, "woba_weights").select(
        F.col("season").alias("year_id"), F.col("woba").alias("league_woba"), (F.col("woba_scale") * F.col("r_w")).alias("per_win")
    )
    above = rates.milli_to_double(F.col("num_m")) - F.col("league_woba") * F.col("den")
    seasons = _season_sums(spark, input_dir).join(F.broadcast(league), "year_id")
    value = F.when(F.col("per_win") != 0, above / F.col("per_win")).otherwise(0.0)

    def total(values) -> F.Column:
        return F.aggregate(values, F.lit(0.0), lambda s, v: s + v)

    # One value a season, greatest first: short lists, summed in the same order in every run.
    careers = seasons.groupBy("player_id").agg(F.sort_array(F.collect_list(value), asc=False).alias("values")).select(
        "player_id", total(F.col("values")).alias("career_value"), total(F.slice("values", 1, PEAK_SEASONS)).alias("peak_value")
    )
    scored = report.load_profiles(spark, input_dir).join(careers, "player_id").withColumn(
        "score", (F.col("career_value") + F.col("peak_value")) / 2
    )
    scored = store.shared(scored, store.job_dir(spark, "career_and_peak_value") + "/scored")
    means = profiles.cohort(scored).groupBy("most_played_position").agg(rates.exact_mean(F.col("score")).alias("cohort_score"))
    return scored.join(F.broadcast(means), "most_played_position", "left").select(
        "player_id",
        "most_played_position",
        F.when(F.col("inducted"), "Y").otherwise("N").alias("inducted"),
        "career_value",
        "peak_value",
        "score",
        "cohort_score",
    )


def active_players_on_pace(spark: SparkSession, input_dir: str) -> DataFrame:
    """Players still active at the cutoff against inducted players after equally many seasons.

    Only the first seasons of a member count, as many as the active player has, so a
    member's later years never change the comparison.
    """
    through = Window.partitionBy("player_id").orderBy("year_id")
    paces = _season_sums(spark, input_dir).select(
        "player_id",
        F.row_number().over(through).cast("bigint").alias("seasons"),
        rates.rate_from_milli(F.sum("num_m").over(through), F.sum("den").over(through)).alias("pace"),
    )
    prof = report.load_profiles(spark, input_dir)
    active = (
        ~F.col("inducted") & (F.col("last_year") >= DEFAULT.cutoff) & F.col("most_played_position").isin(list(DEFAULT.positions))
    )
    members = profiles.cohort(prof).select("player_id", "most_played_position", F.lit(True).alias("is_member"))
    compared = members.unionByName(prof.where(active).select("player_id", "most_played_position", F.lit(False).alias("is_member")))
    last = F.col("seasons") == F.max("seasons").over(Window.partitionBy("player_id"))
    rows = paces.join(compared, "player_id").withColumn("last", last).where("is_member or last")
    rows = rows.withColumn("stage", F.struct("most_played_position", "seasons"))
    rows = store.shared(rows, store.job_dir(spark, "active_players_on_pace") + "/paces")
    counts = ranking.members_below(rows, "stage", "pace", "is_member", width=PACE_WIDTH, span=PACE_SPAN)
    return rows.where(~F.col("is_member")).join(counts, ["stage", "pace"]).select(
        "player_id",
        "most_played_position",
        "seasons",
        F.col("pace").alias("woba"),
        "n",
        F.col("below").alias("ahead_of"),
        rates.percentage(F.col("below"), F.col("n")).alias("percentage"),
    )


def similar_careers(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every player the report names, the ten inducted players at the position with the most similar careers."""
    folder = store.job_dir(spark, "similar_careers")
    prof = store.shared(report.load_profiles(spark, input_dir), folder + "/profiles")
    keys = ["player_id", "most_played_position"]
    compared = profiles.cohort(prof).select(*keys, F.lit(True).alias("is_member")).unionByName(
        report.overlooked_report(prof).select(*keys, F.lit(False).alias("is_member"))
    )
    totals = similarity.career_totals(read_table(spark, input_dir, "batting"))
    careers = store.shared(compared.join(totals, "player_id"), folder + "/careers")
    return similarity.most_similar(
        careers.where(~F.col("is_member")), careers.where("is_member"), "most_played_position", SIMILAR_MEMBERS
    )
