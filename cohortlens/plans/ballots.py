"""Jobs over Hall of Fame ballots."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import ballots, career, pairing
from cohortlens.sources import store
from cohortlens.sources.tables import read_inputs, read_table

#: A condition on one ballot: for each field named, what its value must meet.
Condition = dict[str, Callable[[Column], Column]]

BALLOT_TYPES = {"year_id": "int", "voted_by": "string", "votes": "int", "inducted": "string", "category": "string"}


def inducted_players(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per inductee: the earliest induction year and that ballot's category."""
    return ballots.inductions(read_table(spark, input_dir, "halloffame"))


def ballot_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per person on the ballot: appearances, year span, best vote share, inducted."""
    return ballots.ballot_summary(read_table(spark, input_dir, "halloffame"))


def career_with_ballots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Career figures with the player's sorted ballot history attached (empty if none)."""
    batting, weights, hof = read_inputs(spark, input_dir, "batting", "woba_weights", "halloffame")
    careers = career.career_rates(batting, weights)
    joined = careers.join(ballots.ballot_history(hof), "player_id", "left")
    empty = F.array().cast("array<struct<year_id:int,voted_by:string,votes:int,inducted:string,category:string>>")
    return joined.select(
        "player_id", "woba", "total_ab", "last_year", F.coalesce("ballots", empty).alias("ballots")
    )


def ballots_to_induction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every ballot of an inducted person beside each ballot that inducted them."""
    hof = read_table(spark, input_dir, "halloffame")
    first = hof.select("player_id", F.col("year_id").alias("ballot_year"), F.col("voted_by").alias("ballot_by"))
    second = hof.where(F.col("inducted") == "Y").select(
        "player_id", F.col("year_id").alias("inducted_year"), F.col("voted_by").alias("inducted_by"), "category"
    )
    waited = (F.col("inducted_year") - F.col("ballot_year")).cast("bigint")
    return pairing.join_pairs(first, second, "player_id").withColumn("years_waited", waited)


def search_ballots(spark: SparkSession, documents: str, conditions: list[Condition]) -> DataFrame:
    """Players in the stored rows of ``career_with_ballots`` whose ballots meet every condition.

    A condition is met when one ballot meets all its comparisons; a comparison with NULL
    is never met.  ``matches`` counts the ballots that meet any condition.  Only the
    ballot fields that the conditions name are read.
    """
    fields = [f for f in BALLOT_TYPES if any(f in c for c in conditions)]
    unknown = {f for c in conditions for f in c} - set(fields)
    if unknown or not all(conditions) or not conditions:
        raise ValueError(f"conditions must name fields of a ballot: {sorted(unknown)}")
    ballot = ",".join(f"{f}:{BALLOT_TYPES[f]}" for f in fields)
    rows = spark.read.schema(f"player_id string, woba double, last_year int, ballots array<struct<{ballot}>>").parquet(documents)

    def met(condition: Condition) -> Callable[[Column], Column]:
        return lambda b: F.coalesce(reduce(and_, [test(b[f]) for f, test in condition.items()]), F.lit(False))

    found = reduce(and_, [F.exists("ballots", met(c)) for c in conditions])
    some = F.filter("ballots", lambda b: reduce(or_, [met(c)(b) for c in conditions]))
    return rows.where(found).select("player_id", "woba", "last_year", F.size(some).cast("bigint").alias("matches"))


#: Turned down by the writers, inducted by others.
INDUCTED_BY_OTHERS: list[Condition] = [
    {"voted_by": lambda v: v == "BBWAA", "inducted": lambda v: v == "N"},
    {"voted_by": lambda v: v != "BBWAA", "inducted": lambda v: v == "Y"},
]


def ballot_document_search(
    spark: SparkSession, input_dir: str, conditions: list[Condition] | None = None, output_dir: str | None = None
) -> DataFrame:
    """Store each career with its ballots, and find players by conditions on these ballots."""
    with store.new_version(spark, "ballot_document_search", output_dir) as folder:
        career_with_ballots(spark, input_dir).write.parquet(folder + "/careers")
    return search_ballots(spark, folder + "/careers", conditions or INDUCTED_BY_OTHERS)
