"""Jobs over appearances: position totals, primary position and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import positions
from cohortlens.options import TIE_ORDER_DH_FIRST
from cohortlens.sources.tables import APPEARANCE_COUNTS, read_table

TOTALS_OUT = ("g_c", "g_p", "g_1b", "g_2b", "g_3b", "g_ss", "g_of", "g_dh")


def position_totals(spark: SparkSession, input_dir: str, settings=("parts", "total")) -> DataFrame:
    """Career games at the eight position groups, for each outfield setting.

    Both settings come from one scan and one aggregate: each setting is a
    column of per-row outfield games, and the two result sets are unpivoted.
    """
    app = read_table(spark, input_dir, "appearances")
    per_row = [F.col(c).cast("bigint").alias(c) for c in TOTALS_OUT if c != "g_of"]
    per_row += [positions.outfield_games(s).alias(f"__of_{s}") for s in settings]
    zero = F.lit(0).cast("bigint")
    sums = app.select("player_id", *per_row).groupBy("player_id").agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in TOTALS_OUT if c != "g_of"],
        *[F.coalesce(F.sum(f"__of_{s}"), zero).alias(f"__of_{s}") for s in settings],
    )
    setting = F.explode(
        F.array(*[F.struct(F.lit(s).alias("outfield"), F.col(f"__of_{s}").alias("g_of")) for s in settings])
    )
    return sums.select("*", setting.alias("__s")).select(
        F.col("__s.outfield").alias("outfield"),
        "player_id",
        *[F.col("__s.g_of").alias(c) if c == "g_of" else F.col(c) for c in TOTALS_OUT],
    )


def primary_position(spark: SparkSession, input_dir: str, tie_order=TIE_ORDER_DH_FIRST) -> DataFrame:
    """Each player's most-played position (outfield from its parts) and its games."""
    totals = positions.position_totals(read_table(spark, input_dir, "appearances"))
    return positions.primary_position(totals, tie_order)


def appearance_career_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every appearance count summed over a career, with the last season."""
    return positions.appearance_totals(read_table(spark, input_dir, "appearances"), APPEARANCE_COUNTS)


def position_games_long(spark: SparkSession, input_dir: str) -> DataFrame:
    """Career games per player and fielding column in long form."""
    return positions.games_long(read_table(spark, input_dir, "appearances"))


def position_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Career totals as ordered ``{k, v}`` pairs (outfield from g_of, NULLs as 0)."""
    totals = positions.position_totals(read_table(spark, input_dir, "appearances"), "total")
    return positions.position_entries(totals)


def position_leaders_tied(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every position sharing the top total, the first of them and how many tie."""
    totals = positions.position_totals(read_table(spark, input_dir, "appearances"), "total")
    return positions.position_leaders(totals)
