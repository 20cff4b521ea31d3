"""Player profiles and the overlooked-player report, under any ``ReportOptions``.

A profile is one row per player with career figures, primary position and the
induction flags.  Its three inputs are each aggregated by ``player_id`` before
joining, so the joins meet on already hash-partitioned aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import rates
from cohortlens.operators import ballots, career, positions, ranking
from cohortlens.options import DEFAULT, ReportOptions


def career_part(batting: DataFrame, weights: DataFrame, opts: ReportOptions = DEFAULT) -> DataFrame:
    """``player_id, num_m, den, total_ab, last_year, woba`` over weighted batting rows."""
    return career_figures(career.career_sums(career.weighted_rows(batting, weights, opts.null_counts)), opts)


def career_figures(sums: DataFrame, opts: ReportOptions = DEFAULT) -> DataFrame:
    """The columns of ``career_part`` from career sums."""
    return sums.select(
        "player_id",
        "num_m",
        "den",
        F.col("total_ab").cast("bigint").alias("total_ab"),
        F.col("last_year").cast("int").alias("last_year"),
        rates.rate_from_milli(F.col("num_m"), F.col("den"), opts.zero_rate).alias("woba"),
    )


def position_part(appearances: DataFrame, opts: ReportOptions = DEFAULT) -> DataFrame:
    """``player_id, most_played_position, games`` (and ``last_year`` when it comes
    from appearances)."""
    by_appearance = opts.last_year_from == "appearances"
    totals = positions.position_totals(
        appearances, opts.outfield, zero_nulls=opts.null_counts == "zero", last_year=by_appearance
    )
    top = positions.leader(opts.tie_order)
    return totals.select(
        "player_id",
        top["label"].alias("most_played_position"),
        top["games"].alias("games"),
        *([F.col("last_year").cast("int").alias("last_year")] if by_appearance else []),
    )


def flags_part(halloffame: DataFrame, opts: ReportOptions = DEFAULT) -> DataFrame:
    """``player_id, inducted, member``, one row per person on a ballot."""
    return ballots.induction_flags(halloffame, opts.cohort_category)


def combine(career_: DataFrame, position_: DataFrame, flags: DataFrame, opts: ReportOptions = DEFAULT) -> DataFrame:
    """Join the three per-player parts into profiles (players need both career and position)."""
    if opts.last_year_from == "appearances":
        career_ = career_.drop("last_year")
    joined = career_.join(position_, "player_id").join(flags, "player_id", "left")
    return joined.select(
        "player_id",
        "most_played_position",
        "games",
        "last_year",
        "woba",
        "total_ab",
        F.coalesce("inducted", F.lit(False)).alias("inducted"),
        F.coalesce("member", F.lit(False)).alias("member"),
    )


def profiles(
    batting: DataFrame,
    appearances: DataFrame,
    halloffame: DataFrame,
    weights: DataFrame,
    opts: ReportOptions = DEFAULT,
) -> DataFrame:
    """``player_id, most_played_position, games, last_year, woba, total_ab, inducted, member``.

    ``inducted``: any 'Y' ballot; ``member``: a 'Y' ballot that qualifies for
    the cohort (in ``opts.cohort_category`` when set).  Players need weighted
    batting rows and appearances; players without ballots are not inducted.
    """
    return combine(
        career_part(batting, weights, opts),
        position_part(appearances, opts),
        flags_part(halloffame, opts),
        opts,
    )


def cohort(prof: DataFrame, opts: ReportOptions = DEFAULT) -> DataFrame:
    """Cohort members: qualifying inductees retired before the cutoff at reported positions."""
    labels = list(opts.positions)
    return prof.where(
        F.col("member")
        & (F.col("last_year") < opts.cutoff)
        & F.col("most_played_position").isin(labels)
        & F.col("woba").isNotNull()
    )


def contenders(prof: DataFrame, opts: ReportOptions = DEFAULT) -> DataFrame:
    """Players who could be reported: never inducted, retired, above the at-bat floor."""
    labels = list(opts.positions)
    return prof.where(
        ~F.col("inducted")
        & (F.col("last_year") < opts.cutoff)
        & (F.col("total_ab") > opts.min_ab)
        & F.col("most_played_position").isin(labels)
        & F.col("woba").isNotNull()
    )


def cohort_counts(prof: DataFrame, opts: ReportOptions = DEFAULT) -> DataFrame:
    """Per distinct (position, woba) of cohort and contenders: ``at``, ``below``, ``n``."""
    cols = ["most_played_position", "woba"]
    rows = cohort(prof, opts).select(*cols, F.lit(True).alias("is_member")).unionByName(
        contenders(prof, opts).select(*cols, F.lit(False).alias("is_member"))
    )
    return ranking.members_below(rows, "most_played_position", "woba", "is_member", width=ranking.RATE_WIDTH)


def scored_contenders(
    prof: DataFrame, opts: ReportOptions = DEFAULT, counts: DataFrame | None = None
) -> DataFrame:
    """Contenders with ``beaten`` (cohort members strictly below), ``n`` and ``k``.

    A contender clears the threshold (the k-th smallest member value) exactly
    when ``beaten >= k``, so one count answers both questions.
    """
    counts = counts if counts is not None else cohort_counts(prof, opts)
    scored = contenders(prof, opts).join(
        counts.select("most_played_position", "woba", F.col("below").alias("beaten"), "n"),
        ["most_played_position", "woba"],
    )
    k = ranking.nearest_rank(opts.quantile, F.col("n"))
    return scored.withColumn("k", k).where(F.col("n") > 0)


def report(prof: DataFrame, opts: ReportOptions = DEFAULT) -> DataFrame:
    """``player_id, most_played_position, woba, percentage, beaten, n`` of reported players."""
    s = scored_contenders(prof, opts)
    return s.where(F.col("beaten") >= F.col("k")).select(
        "player_id",
        "most_played_position",
        "woba",
        rates.percentage(F.col("beaten"), F.col("n")).alias("percentage"),
        "beaten",
        "n",
    )


def report_order(positions_order) -> list:
    """Sort keys: position in report order, then player id."""
    return [
        F.array_position(F.array(*[F.lit(p) for p in positions_order]), F.col("most_played_position")),
        F.col("player_id"),
    ]
