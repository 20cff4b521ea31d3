"""The inducted careers most like a player's, without comparing every pair.

The distance of two careers is the sum of the absolute differences of their totals, each
total counted in its own unit.  All units divide 300, so distances are whole numbers of
three-hundredths.  A career's level is the sum of its totals in these units.  Two levels
never lie further apart than the careers, so members are cut into ranges of their level,
and a career is compared with those ranges only that its k-th nearest member in its own
range leaves open.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.search import count_below
from cohortlens.operators.ranking import value_bounds

POINTS = 1000
PARTS = 300
#: How much of each total costs one point of similarity.
POINT_COSTS = {"g": 20, "ab": 75, "r": 10, "h": 15, "doubles": 5, "triples": 4, "hr": 2, "rbi": 10, "bb": 25, "so": 150, "sb": 20}


def career_totals(batting: DataFrame) -> DataFrame:
    """``player_id, totals, level`` over all batting rows; a NULL counts 0."""
    sums = [F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)) * (PARTS // cost) for c, cost in POINT_COSTS.items()]
    totals = batting.groupBy("player_id").agg(F.array(*sums).alias("totals"))
    return totals.withColumn("level", reduce(add, (F.get("totals", F.lit(k)) for k in range(len(POINT_COSTS)))))


def _distance(a: str, b: str) -> Column:
    return reduce(add, (F.abs(F.get(a, F.lit(k)) - F.get(b, F.lit(k))) for k in range(len(POINT_COSTS))))


def most_similar(careers: DataFrame, members: DataFrame, group: str, k: int, ranges: int = 64) -> DataFrame:
    """``player_id, member_id, <group>, place, similarity``: each career's k nearest members of its group.

    Both inputs hold ``player_id, <group>, totals, level`` with one row a player, and are read
    several times, so they should be stored.  Equal distances are ordered by member_id.  A
    group with fewer than k members gives them all, one without members no row.
    """
    bounds = value_bounds(members, group, "level", ranges)

    def range_of(level: Column) -> Column:
        return count_below(level, F.col("__bounds"), ranges - 1)

    placed = members.join(F.broadcast(bounds), group).select(
        group, range_of(F.col("level")).alias("range"), F.col("player_id").alias("member_id"), F.col("totals").alias("member_totals")
    )
    asked = careers.join(F.broadcast(bounds), group)
    order = Window.partitionBy("player_id").orderBy("distance", "member_id")

    def nearest(rows: DataFrame) -> DataFrame:
        # Spark keeps k rows a player in each task before it shuffles them.
        pairs = rows.join(placed, [group, "range"]).select(
            "player_id", "member_id", group, _distance("totals", "member_totals").alias("distance")
        )
        return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)

    own = nearest(asked.select("player_id", group, "totals", range_of(F.col("level")).alias("range")))
    reach = own.where(F.col("place") == k).select("player_id", F.col("distance").alias("reach"))
    first = F.when(F.col("reach").isNull(), 0).otherwise(range_of(F.col("level") - F.col("reach")))
    last = F.when(F.col("reach").isNull(), ranges - 1).otherwise(range_of(F.col("level") + F.col("reach")))
    open_ranges = asked.join(reach, "player_id", "left").select(
        "player_id", group, "totals", F.explode(F.sequence(first, last)).alias("range")
    )
    similarity = (F.lit(POINTS * PARTS) - F.col("distance")).cast("double") / F.lit(float(PARTS))
    return nearest(open_ranges).select("player_id", "member_id", group, "place", similarity.alias("similarity"))
