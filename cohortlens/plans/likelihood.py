"""Induction likelihood: a learned score that ranks overlooked players.

The fixed-bar report answers "who beats the 25th percentile of inductees at
their position"; this job answers "who looks most like an inductee" by
fitting a random forest on past ballot outcomes and scoring everyone.

Plan: the profiles are stored once in the job's folder (they feed both the
training rows and the scored rows); the ballot table is reduced to one row per
player before it is joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import likelihood
from cohortlens.options import DEFAULT
from cohortlens.plans.report import shared_profiles
from cohortlens.sources.tables import read_table

# Players are dealt into this many parts; each part is scored by a model fitted on the others.
FOLDS = 2

OUTPUT_COLUMNS = (
    "player_id",
    "most_played_position",
    "last_year",
    "woba",
    "total_ab",
    "inducted",
    "on_ballot",
    "score",
)


def scored_players(prof: DataFrame, halloffame: DataFrame, cutoff: int = DEFAULT.cutoff) -> DataFrame:
    """Fit on ballot players retired before ``cutoff``; score every profile.

    A model that has seen a player lose on the ballot marks that player down, so
    nobody is scored by a model fitted on them.
    """
    ballots = likelihood.ballot_players(halloffame)
    fold = F.pmod(F.xxhash64("player_id"), F.lit(FOLDS))
    rows = likelihood.training_rows(prof, ballots, cutoff)
    parts = [likelihood.score(likelihood.fit(rows.where(fold != k)), prof.where(fold == k)) for k in range(FOLDS)]
    scored = reduce(DataFrame.unionByName, parts).join(
        ballots.select("player_id", F.lit(True).alias("on_ballot")), "player_id", "left"
    )
    return scored.select(
        *OUTPUT_COLUMNS[:-2],
        F.coalesce(F.col("on_ballot"), F.lit(False)).alias("on_ballot"),
        "score",
    )


def induction_likelihood(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every profiled player with the model's induction probability, highest first.

    Non-inducted rows near the top are the players the model finds most
    overlooked.  The order is a distributed range sort, not a single-task rank.
    """
    prof = shared_profiles(spark, input_dir, "induction_likelihood")
    scored = scored_players(prof, read_table(spark, input_dir, "halloffame"))
    return scored.orderBy(F.desc("score"), "player_id")
