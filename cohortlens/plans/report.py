"""The overlooked-player report and the cohort queries around it.

Each job reads the four inputs by column name from ``input_dir`` and returns a
lazy DataFrame; jobs whose result is a stored artifact write it and return the
stored copy.  All of them share one plan shape:

    batting ⋈ broadcast(weights) → Σ by player ┐
    appearances → Σ by player → argmax         ├─ profile → cohort / contenders
    ballots → flags by player                  ┘            → bucketed ranking
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import rates
from cohortlens.functions.formatting import report_line
from cohortlens.operators import cleaning, profiles, ranking
from cohortlens.options import DEFAULT, REPORTED_POSITIONS, ReportOptions
from cohortlens.sources import files, store
from cohortlens.sources.tables import read_inputs, read_table

REPORT_COLUMNS = (
    ("player_id", "string"),
    ("most_played_position", "string"),
    ("woba", "double"),
    ("percentage", "double"),
)


def load_profiles(
    spark: SparkSession, input_dir: str, opts: ReportOptions = DEFAULT, batting: DataFrame | None = None
) -> DataFrame:
    """Profiles under ``opts`` from the tables in ``input_dir`` (``batting`` may be given)."""
    b, a, h, w = read_inputs(spark, input_dir, "batting", "appearances", "halloffame", "woba_weights")
    return profiles.profiles(batting if batting is not None else b, a, h, w, opts)


def shared_profiles(
    spark: SparkSession,
    input_dir: str,
    job: str,
    opts: ReportOptions = DEFAULT,
    batting: DataFrame | None = None,
) -> DataFrame:
    """Profiles stored once (in the job's folder) for jobs that rank contenders
    against the cohort: the ranking and the contender rows both start from them."""
    path = store.job_dir(spark, job) + "/shared_profiles"
    return store.shared(load_profiles(spark, input_dir, opts, batting), path)


def profile_table(prof: DataFrame) -> DataFrame:
    """Stored profile shape: induction as 'Y'/'N'."""
    return prof.select(
        "player_id",
        "most_played_position",
        "last_year",
        "woba",
        "total_ab",
        F.when(F.col("inducted"), F.lit("Y")).otherwise(F.lit("N")).alias("inducted"),
    )


def player_profile_table(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """One stored profile per player, replacing the previous table; returns the stored copy."""
    with store.new_version(spark, "player_profile_table", output_dir) as folder:
        return store.materialize(profile_table(load_profiles(spark, input_dir)), folder + "/profile")


def hof_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Inductees retired before the cutoff at the six reported positions."""
    prof = load_profiles(spark, input_dir)
    return profiles.cohort(prof).select("player_id", "most_played_position", "woba", "last_year")


def cohort_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cohort members per reported position; every position appears, 0 when empty."""
    members = profiles.cohort(load_profiles(spark, input_dir))
    counts = members.groupBy("most_played_position").agg(F.count("*").alias("n"))
    labels = spark.createDataFrame([(p,) for p in REPORTED_POSITIONS], "most_played_position string")
    return labels.join(F.broadcast(counts), "most_played_position", "left").select(
        "most_played_position", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")
    )


def _member_counts(prof: DataFrame, opts: ReportOptions = DEFAULT) -> DataFrame:
    members = profiles.cohort(prof, opts).select(
        "most_played_position", "woba", F.lit(True).alias("is_member")
    )
    return ranking.members_below(members, "most_played_position", "woba", "is_member", width=ranking.RATE_WIDTH)


def cohort_threshold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Nearest-rank 25th percentile of cohort rates per position (no interpolation)."""
    counts = _member_counts(load_profiles(spark, input_dir))
    return ranking.order_statistic(counts, "most_played_position", "woba", DEFAULT.quantile).select(
        "most_played_position", "n", "k", F.col("woba").alias("threshold")
    )


def _eligible(prof: DataFrame, opts: ReportOptions = DEFAULT) -> DataFrame:
    s = profiles.scored_contenders(prof, opts)
    return s.where(F.col("beaten") >= F.col("k"))


def eligible_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Non-inducted players above their position's threshold, floor and cutoff."""
    prof = shared_profiles(spark, input_dir, "eligible_candidates")
    thresholds = ranking.order_statistic(
        _member_counts(prof), "most_played_position", "woba", DEFAULT.quantile
    ).select("most_played_position", F.col("woba").alias("threshold"))
    cands = profiles.contenders(prof).join(F.broadcast(thresholds), "most_played_position")
    return cands.where(F.col("woba") > F.col("threshold")).select(
        "player_id", "most_played_position", "woba", "total_ab", "last_year", "threshold"
    )


def players_beaten(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per eligible candidate: cohort members strictly below, cohort size and share."""
    e = _eligible(shared_profiles(spark, input_dir, "players_beaten"))
    return e.select(
        "player_id",
        "most_played_position",
        "beaten",
        "n",
        rates.percentage(F.col("beaten"), F.col("n")).alias("percentage"),
    )


def overlooked_report(prof: DataFrame, opts: ReportOptions = DEFAULT) -> DataFrame:
    return profiles.report(prof, opts).select(*[c for c, _ in REPORT_COLUMNS])


def overlooked_candidates(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flagship: write the report as one headed CSV, ordered by position then player.

    It replaces the report written before, as the current version.  Returns the
    written report read back.
    """
    with store.new_version(spark, "overlooked_candidates", output_dir) as folder:
        prof = store.shared(load_profiles(spark, input_dir), folder + "/shared_profiles")
        return write_report(prof, folder + "/report")


def write_report(prof: DataFrame, path: str) -> DataFrame:
    """The report from profiles as one headed CSV at ``path``, read back."""
    files.write_single_csv(overlooked_report(prof), path, profiles.report_order(DEFAULT.positions))
    return files.read_report_csv(prof.sparkSession, path, REPORT_COLUMNS)


def overlooked_by_quantile(spark: SparkSession, input_dir: str, q: float = 0.5) -> DataFrame:
    """The report with the cohort percentile ``q`` as a parameter (rank ceil(q*n))."""
    opts = DEFAULT.with_(quantile=q)
    rep = overlooked_report(shared_profiles(spark, input_dir, "overlooked_by_quantile"), opts)
    return rep.select(F.lit(q).cast("double").alias("q"), *rep.columns)


def overlooked_quantile_sweep(
    spark: SparkSession, input_dir: str, quantiles=(0.25, 0.5, 0.75)
) -> DataFrame:
    """The report at several cohort percentiles from one ranking pass.

    Cohort counts are computed once; each contender row is replicated once per
    percentile (a fixed, small list) and kept where it clears that bar, so the
    list for every bar costs one plan instead of one job per bar.
    """
    prof = shared_profiles(spark, input_dir, "overlooked_quantile_sweep")
    scored = profiles.scored_contenders(prof)
    bars = [F.struct(F.lit(float(q)).alias("q"), ranking.nearest_rank(q, F.col("n")).alias("k")) for q in quantiles]
    per_q = scored.select("*", F.explode(F.array(*bars)).alias("bar"))
    return per_q.where(F.col("beaten") >= F.col("bar.k")).select(
        "bar.q",
        "player_id",
        "most_played_position",
        "woba",
        rates.percentage(F.col("beaten"), F.col("n")).alias("percentage"),
    )


def position_report(
    spark: SparkSession,
    input_dir: str,
    position: str = "DH",
    cutoff: int = 2017,
    min_ab: int = 4000,
    q: float = 0.25,
) -> DataFrame:
    """The report for one position label, parameters bound as typed literals.

    The label is compared as a value (``isin``), never spliced into query text.
    """
    opts = DEFAULT.with_(positions=(position,), cutoff=cutoff, min_ab=min_ab, quantile=q)
    return overlooked_report(shared_profiles(spark, input_dir, "position_report", opts), opts)


def report_text_lines(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """The report as headerless ``id,position,woba,percentage`` lines, fixed decimals."""
    with store.new_version(spark, "report_text_lines", output_dir) as folder:
        rep = overlooked_report(store.shared(load_profiles(spark, input_dir), folder + "/shared_profiles"))
        lines = rep.select(
            report_line(F.col("player_id"), F.col("most_played_position"), F.col("woba"), F.col("percentage")).alias("line")
        )
        files.write_lines(lines, folder + "/lines")
        return files.read_lines(spark, folder + "/lines")


def report_after_updates(spark: SparkSession, input_dir: str) -> DataFrame:
    """The report on batting after merging the later release of corrections."""
    batting, updates = read_inputs(spark, input_dir, "batting", "batting_updates")
    merged = cleaning.merge_updates(batting, updates)
    return overlooked_report(shared_profiles(spark, input_dir, "report_after_updates", batting=merged))


def cohort_ranked(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cohort members with their 1-based rank by (woba, player_id) within the position."""
    members = profiles.cohort(shared_profiles(spark, input_dir, "cohort_ranked")).select(
        "most_played_position", "player_id", "woba"
    )
    ranked = ranking.rank_members(members, "most_played_position", "woba", "player_id", width=ranking.RATE_WIDTH)
    return ranked.select("most_played_position", "rank", "player_id", "woba")


def inductee_standing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per cohort member: peers strictly below, share of the cohort, under-threshold flag."""
    prof = shared_profiles(spark, input_dir, "inductee_standing")
    members = profiles.cohort(prof)
    counts = _member_counts(prof)
    thresholds = ranking.order_statistic(counts, "most_played_position", "woba", DEFAULT.quantile).select(
        "most_played_position", F.col("woba").alias("threshold")
    )
    joined = members.join(counts.select("most_played_position", "woba", "below", "n"), ["most_played_position", "woba"])
    return joined.join(F.broadcast(thresholds), "most_played_position").select(
        "player_id",
        "most_played_position",
        "woba",
        "n",
        "below",
        rates.percentage(F.col("below"), F.col("n")).alias("percentage"),
        (F.col("woba") < F.col("threshold")).alias("below_threshold"),
    )


def cohort_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per position with members: size, min/25th/median/mean/max rate, candidates found.

    The mean is exact and rounded once, so every column is the same in every run.
    """
    prof = shared_profiles(spark, input_dir, "cohort_summary")
    counts = profiles.cohort_counts(prof)
    stats = profiles.cohort(prof).groupBy("most_played_position").agg(
        F.count("*").alias("n"),
        F.min("woba").alias("min_woba"),
        rates.exact_mean(F.col("woba")).alias("mean_woba"),
        F.max("woba").alias("max_woba"),
    )
    quart = ranking.order_statistic(counts, "most_played_position", "woba", 0.25).select(
        "most_played_position", F.col("woba").alias("threshold")
    )
    median = ranking.order_statistic(counts, "most_played_position", "woba", 0.5).select(
        "most_played_position", F.col("woba").alias("median_woba")
    )
    found = (
        profiles.scored_contenders(prof, counts=counts)
        .where(F.col("beaten") >= F.col("k"))
        .groupBy("most_played_position")
        .agg(F.count("*").alias("candidates"))
    )
    return (
        stats.join(quart, "most_played_position")
        .join(median, "most_played_position")
        .join(found, "most_played_position", "left")
        .select(
            "most_played_position", "n", "min_woba", "threshold", "median_woba", "mean_woba", "max_woba",
            F.coalesce("candidates", F.lit(0).cast("bigint")).alias("candidates"),
        )
    )


def _candidate_pairs(prof: DataFrame) -> DataFrame:
    cands = _eligible(prof).select(
        F.col("player_id").alias("candidate_id"), "most_played_position", "woba"
    )
    members = profiles.cohort(prof).select(F.col("player_id").alias("member_id"), "most_played_position", "woba")
    return ranking.pairs_below(cands, members, "most_played_position", "woba")


def candidate_cohort_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every (candidate, cohort member) at one position where the candidate rates higher."""
    pairs = _candidate_pairs(shared_profiles(spark, input_dir, "candidate_cohort_pairs"))
    return pairs.select(
        "candidate_id",
        "member_id",
        "most_played_position",
        F.col("woba").alias("candidate_woba"),
        F.col("member_woba"),
    )


def candidates_with_beaten_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each candidate with the sorted ids of the cohort members they outperform."""
    prof = shared_profiles(spark, input_dir, "candidates_with_beaten_list")
    lists = _candidate_pairs(prof).groupBy("candidate_id").agg(
        F.sort_array(F.collect_list("member_id")).alias("beaten_ids")
    )
    cands = _eligible(prof).select("player_id", "most_played_position", "woba")
    joined = cands.join(lists, cands.player_id == lists.candidate_id, "left")
    ids = F.coalesce(F.col("beaten_ids"), F.array().cast("array<string>"))
    return joined.select(
        "player_id", "most_played_position", "woba", F.size(ids).cast("int").alias("beaten"), ids.alias("beaten_ids")
    )


def approx_cohort_threshold(spark: SparkSession, input_dir: str, accuracy: int = 10000) -> DataFrame:
    """25th percentile of cohort rates from a mergeable quantile sketch; n exact."""
    members = profiles.cohort(load_profiles(spark, input_dir))
    return members.groupBy("most_played_position").agg(
        F.count("*").alias("n"),
        F.percentile_approx("woba", DEFAULT.quantile, accuracy).alias("threshold"),
    )


SKETCH_POINTS = 1000


def approx_players_beaten(spark: SparkSession, input_dir: str, accuracy: int = 10000) -> DataFrame:
    """Share of the cohort each eligible candidate outperforms, read off a quantile sketch.

    The cohort of each position is summarised by quantiles at (j - 0.5)/M for
    j = 1..M; the share below a value is the fraction of those quantiles below
    it, within 0.5/M plus the sketch's rank error.  The sketch has M values per
    position (bounded), so it is broadcast; no cohort rows meet candidate rows.
    """
    from cohortlens.functions.search import with_count_below

    prof = shared_profiles(spark, input_dir, "approx_players_beaten")
    fractions = [(j - 0.5) / SKETCH_POINTS for j in range(1, SKETCH_POINTS + 1)]
    sketch = profiles.cohort(prof).groupBy("most_played_position").agg(
        F.percentile_approx("woba", fractions, accuracy).alias("__q")
    )
    # Who is a candidate is exact and needs one threshold a position, not the ranking.
    thresholds = ranking.order_statistic(
        _member_counts(prof), "most_played_position", "woba", DEFAULT.quantile
    ).select("most_played_position", F.col("woba").alias("threshold"))
    cands = (
        profiles.contenders(prof)
        .join(F.broadcast(thresholds), "most_played_position")
        .where(F.col("woba") > F.col("threshold"))
        .select("player_id", "most_played_position", "woba")
    )
    with_sketch = cands.join(F.broadcast(sketch), "most_played_position")
    counted = with_count_below(with_sketch, "woba", "__q", SKETCH_POINTS, "__below")
    return counted.select(
        "player_id",
        "most_played_position",
        (F.col("__below").cast("double") / F.lit(float(SKETCH_POINTS)) * F.lit(100.0)).alias("percentage"),
    )
