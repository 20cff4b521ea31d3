"""Career and season rates from batting rows.

Batting joins the weights table, which holds one row per season (a calendar-
bounded dimension), so the join is a broadcast hash join with no shuffle of
batting.  All sums are partial aggregates: map-side combining collapses a hot
player's rows per partition before the shuffle, so a player holding a large
share of all rows does not become one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import rates


def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def weighted_rows(
    batting: DataFrame,
    weights: DataFrame,
    null_counts: str = "skip",
    hits_only: bool = False,
    keep_unweighted: bool = False,
) -> DataFrame:
    """Batting rows with ``num_m`` (thousandths) and ``den`` from that season's weights.

    Rows of seasons without weights are dropped, or kept with NULL terms when
    ``keep_unweighted`` (they still count towards at-bats and last season).
    The weights side is one row per season, so it is broadcast.
    """
    w = F.broadcast(rates.weights_milli(weights))
    how = "left" if keep_unweighted else "inner"
    joined = batting.join(w, "year_id", how)
    weighted = F.col("m_1b").isNotNull()
    return joined.select(
        *batting.columns,
        F.when(weighted, rates.num_milli(null_counts, hits_only)).alias("num_m"),
        F.when(weighted, rates.den(null_counts, hits_only)).alias("den"),
        weighted.alias("weighted"),
    )


def sum_or_zero(c: str) -> F.Column:
    return F.coalesce(F.sum(c), _zero())


def career_sums(rows: DataFrame, keys=("player_id",)) -> DataFrame:
    """Per key: ``num_m``, ``den`` and ``ab`` sums (NULLs skipped, 0 if none) and last year."""
    return rows.groupBy(*keys).agg(
        sum_or_zero("num_m").alias("num_m"),
        sum_or_zero("den").alias("den"),
        sum_or_zero("ab").alias("total_ab"),
        F.max("year_id").alias("last_year"),
    )


def added_sums(sums: DataFrame, more: DataFrame) -> DataFrame:
    """Career sums over the rows of both, which share no row."""
    return sums.unionByName(more).groupBy("player_id").agg(
        *[F.sum(c).alias(c) for c in ("num_m", "den", "total_ab")], F.max("last_year").alias("last_year")
    )


def career_rates(
    batting: DataFrame,
    weights: DataFrame,
    null_counts: str = "skip",
    zero_rate: float | None = 0.0,
) -> DataFrame:
    """``player_id, woba, total_ab, last_year`` over the weighted seasons.

    woba is the ratio of sums (never a mean of season rates), exact then
    rounded once; ``zero_rate`` when the denominator sum is 0.
    """
    sums = career_sums(weighted_rows(batting, weights, null_counts))
    return sums.select(
        "player_id",
        rates.rate_from_milli(F.col("num_m"), F.col("den"), zero_rate).alias("woba"),
        F.col("total_ab").cast("bigint").alias("total_ab"),
        F.col("last_year").cast("int").alias("last_year"),
    )


def season_rates(batting: DataFrame, weights: DataFrame) -> DataFrame:
    """Stints merged: ``player_id, year_id, woba, den, num_m`` per weighted season."""
    sums = weighted_rows(batting, weights).groupBy("player_id", "year_id").agg(
        sum_or_zero("num_m").alias("num_m"), sum_or_zero("den").alias("den")
    )
    return sums.select(
        "player_id",
        "year_id",
        rates.rate_from_milli(F.col("num_m"), F.col("den")).alias("woba"),
        F.col("den").cast("bigint").alias("den"),
        "num_m",
    )


def career_from_seasons(seasons: DataFrame) -> DataFrame:
    """Denominator-weighted mean of season rates: sum(woba*den)/sum(den).

    Each season's woba*den equals its exact numerator whenever den > 0, so the
    carried thousandths give the exact weighted mean; a den = 0 season adds
    nothing to either sum.
    """
    contrib = F.when(F.col("den") != 0, F.col("num_m")).otherwise(_zero())
    sums = seasons.groupBy("player_id").agg(
        F.sum(contrib).alias("num_m"), sum_or_zero("den").alias("den")
    )
    return sums.select(
        "player_id", rates.rate_from_milli(F.col("num_m"), F.col("den")).alias("woba")
    )


def team_season_rates(batting: DataFrame, weights: DataFrame) -> DataFrame:
    """``team_id, year_id, players, pa, woba``: the same ratio of sums per team-season.

    Distinct players are counted with a two-level aggregate (team, season,
    player first), which keeps the hot-player rows combined map-side.
    """
    per_player = weighted_rows(batting, weights).groupBy("team_id", "year_id", "player_id").agg(
        sum_or_zero("num_m").alias("num_m"), sum_or_zero("den").alias("den")
    )
    team = per_player.groupBy("team_id", "year_id").agg(
        F.count("*").alias("players"),
        F.sum("num_m").alias("num_m"),
        F.sum("den").alias("pa"),
    )
    return team.select(
        "team_id",
        "year_id",
        F.col("players").cast("bigint").alias("players"),
        F.col("pa").cast("bigint").alias("pa"),
        rates.rate_from_milli(F.col("num_m"), F.col("pa")).alias("woba"),
    )


SEASON_SUMS = ("ab", "h", "doubles", "triples", "hr", "bb", "ibb", "hbp", "sf")


def season_totals(batting: DataFrame) -> DataFrame:
    """One batting line per player and season (all seasons), stints merged."""
    return batting.groupBy("player_id", "year_id").agg(
        F.count("*").alias("stints"),
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in SEASON_SUMS],
    )
