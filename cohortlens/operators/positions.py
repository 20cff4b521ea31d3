"""Career games by fielding position and the primary position.

All per-player totals are partial aggregates over appearances.  The primary
position is an argmax over eight totals with a fixed tie order, computed as
``greatest`` over ``(games, -priority, label)`` structs: one native expression
per row, no explode and no window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.options import TIE_ORDER_DH_FIRST

# Total column behind each position label.
LABEL_COLUMN = {
    "C": "g_c", "P": "g_p", "1B": "g_1b", "2B": "g_2b", "3B": "g_3b",
    "SS": "g_ss", "DH": "g_dh", "OF": "g_of",
}
# The eight totals, in the column order of the position table.
TOTAL_COLUMNS = ("g_c", "g_p", "g_1b", "g_2b", "g_3b", "g_ss", "g_of", "g_dh")
# Fielding columns of the long form, each labelled by its upper-case suffix.
LONG_COLUMNS = (
    "g_p", "g_c", "g_1b", "g_2b", "g_3b", "g_ss", "g_lf", "g_cf", "g_rf", "g_of", "g_dh",
)


def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def _v(name: str, zero_nulls: bool) -> Column:
    c = F.col(name).cast("bigint")
    return F.coalesce(c, _zero()) if zero_nulls else c


def outfield_games(outfield: str = "parts", zero_nulls: bool = False) -> Column:
    """Per-row outfield games: g_lf+g_cf+g_rf ('parts'; NULL if a part is NULL) or g_of."""
    if outfield == "total":
        return _v("g_of", zero_nulls)
    return _v("g_lf", zero_nulls) + _v("g_cf", zero_nulls) + _v("g_rf", zero_nulls)


def position_totals(
    appearances: DataFrame,
    outfield: str = "parts",
    zero_nulls: bool = False,
    last_year: bool = False,
) -> DataFrame:
    """``player_id`` and the eight career totals (NULLs skipped, 0 when all NULL)."""
    per_row = {c: F.col(c).cast("bigint") for c in TOTAL_COLUMNS if c != "g_of"}
    per_row["g_of"] = outfield_games(outfield, zero_nulls)
    aggs = [F.coalesce(F.sum(per_row[c]), _zero()).alias(c) for c in TOTAL_COLUMNS]
    if last_year:
        aggs.append(F.max("year_id").alias("last_year"))
    return appearances.groupBy("player_id").agg(*aggs)


def _ranked(tie_order) -> list[Column]:
    return [
        F.struct(
            F.col(LABEL_COLUMN[lab]).alias("games"),
            F.lit(-i).alias("priority"),
            F.lit(lab).alias("label"),
        )
        for i, lab in enumerate(tie_order)
    ]


def leader(tie_order=TIE_ORDER_DH_FIRST) -> Column:
    """Struct ``(games, priority, label)`` of the most-played position of a totals row."""
    return F.greatest(*_ranked(tie_order))


def primary_position(totals: DataFrame, tie_order=TIE_ORDER_DH_FIRST) -> DataFrame:
    """``player_id, most_played_position, games`` from a totals table."""
    top = leader(tie_order)
    return totals.select(
        "player_id",
        top["label"].alias("most_played_position"),
        top["games"].alias("games"),
    )


def position_entries(totals: DataFrame, order=TIE_ORDER_DH_FIRST) -> DataFrame:
    """Totals as an ordered array of ``{k, v}`` structs, document style."""
    entries = F.array(
        *[F.struct(F.lit(lab).alias("k"), F.col(LABEL_COLUMN[lab]).alias("v")) for lab in order]
    )
    return totals.select("player_id", entries.alias("entries"))


def position_leaders(totals: DataFrame, order=TIE_ORDER_DH_FIRST) -> DataFrame:
    """Every label sharing the top total (in tie order), the first one and the count."""
    top = F.greatest(*[F.col(LABEL_COLUMN[lab]) for lab in order])
    labels = F.array(*[F.lit(lab) for lab in order])
    games = F.array(*[F.col(LABEL_COLUMN[lab]) for lab in order])
    leaders = F.filter(F.arrays_zip(labels.alias("l"), games.alias("g")), lambda e: e["g"] == top)
    return totals.select(
        "player_id", F.transform(leaders, lambda e: e["l"]).alias("leaders")
    ).select(
        "player_id",
        "leaders",
        F.get(F.col("leaders"), 0).alias("most_played"),
        F.size("leaders").cast("int").alias("tied"),
    )


def games_long(appearances: DataFrame) -> DataFrame:
    """``player_id, position, games`` for the eleven fielding columns, zeros kept.

    Sums first (one row per player), then unpivots the small per-player row,
    so the unpivot never multiplies the input rows.
    """
    sums = appearances.groupBy("player_id").agg(
        *[F.coalesce(F.sum(F.col(c).cast("bigint")), _zero()).alias(c) for c in LONG_COLUMNS]
    )
    return sums.unpivot(
        "player_id", list(LONG_COLUMNS), "column", "games"
    ).select(
        "player_id",
        F.upper(F.substring(F.col("column"), 3, 8)).alias("position"),
        "games",
    )


def appearance_totals(appearances: DataFrame, counts) -> DataFrame:
    """Every count summed per player (NULLs skipped, 0 when all NULL) and the last season."""
    return appearances.groupBy("player_id").agg(
        F.max("year_id").alias("last_year"),
        *[F.coalesce(F.sum(F.col(c).cast("bigint")), _zero()).alias(c) for c in counts],
    )
