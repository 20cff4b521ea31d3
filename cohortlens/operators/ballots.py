"""Ballot reductions: a player may hold many ballot rows, so every use of the
ballot table first reduces it to one row per player (partial aggregates),
and only then joins.  Joining raw ballots would fan out profile rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _is_y() -> F.Column:
    return F.col("inducted") == F.lit("Y")


def induction_flags(halloffame: DataFrame, category: str | None = None) -> DataFrame:
    """``player_id, inducted, member``: any 'Y' ballot; a 'Y' ballot in ``category``.

    With ``category`` None the two flags are equal.
    """
    in_cat = _is_y() if category is None else _is_y() & (F.col("category") == F.lit(category))
    return halloffame.groupBy("player_id").agg(
        F.bool_or(F.coalesce(_is_y(), F.lit(False))).alias("inducted"),
        F.bool_or(F.coalesce(in_cat, F.lit(False))).alias("member"),
    )


def inductions(halloffame: DataFrame) -> DataFrame:
    """One row per inducted id: the earliest 'Y' year and that ballot's category.

    The smallest ``(year_id, category)`` struct picks the alphabetically first
    category when one year holds several 'Y' rows.
    """
    first = F.min(F.struct("year_id", "category"))
    return (
        halloffame.where(_is_y())
        .groupBy("player_id")
        .agg(first.alias("f"))
        .select("player_id", F.col("f.year_id").alias("inducted_year"), F.col("f.category").alias("category"))
    )


def induction_category(halloffame: DataFrame) -> DataFrame:
    """Category of the earliest 'Y' ballot, 'Player' before others in that year."""
    first = F.min(F.struct("year_id", (F.col("category") != "Player").alias("other"), "category"))
    return (
        halloffame.where(_is_y())
        .groupBy("player_id")
        .agg(first.alias("f"))
        .select("player_id", F.col("f.category").alias("category"))
    )


def ballot_summary(halloffame: DataFrame) -> DataFrame:
    """Per person: ballots, first and last year, best vote share, inducted."""
    share = F.when(
        F.col("votes").isNotNull() & (F.col("ballots") > 0),
        F.col("votes").cast("double") / F.col("ballots").cast("double"),
    )
    return halloffame.groupBy("player_id").agg(
        F.count("*").alias("ballots"),
        F.min("year_id").alias("first_year"),
        F.max("year_id").alias("last_year"),
        F.max(share).alias("best_share"),
        F.bool_or(F.coalesce(_is_y(), F.lit(False))).alias("inducted"),
    )


BALLOT_FIELDS = ("year_id", "voted_by", "votes", "inducted", "category")


def ballot_history(halloffame: DataFrame) -> DataFrame:
    """``player_id, ballots``: the player's ballot rows as a sorted array of structs.

    Sorted by year, voting body, inducted, votes (NULL first), category; the
    struct field order carries the sort order and is then reshaped.
    """
    key = F.struct("year_id", "voted_by", "inducted", "votes", "category")
    hist = halloffame.groupBy("player_id").agg(F.sort_array(F.collect_list(key)).alias("k"))
    return hist.select(
        "player_id",
        F.transform("k", lambda s: F.struct(*[s[f].alias(f) for f in BALLOT_FIELDS])).alias("ballots"),
    )
