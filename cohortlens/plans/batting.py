"""Jobs over batting rows: rate terms, season and career rates, team rates,
season lines, reload duplicates, unweighted seasons, validation and the merge
of later releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import rates
from cohortlens.operators import career, cleaning
from cohortlens.sources import keyed_table, store
from cohortlens.sources.tables import BATTING, BATTING_COUNTS, ddl, read_inputs, read_table


def woba_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per batting row of a weighted season: ``num`` (nearest double) and exact ``den``."""
    batting, weights = read_inputs(spark, input_dir, "batting", "woba_weights")
    rows = career.weighted_rows(batting, weights)
    return rows.select(
        "player_id", "year_id", "stint",
        rates.milli_to_double(F.col("num_m")).alias("num"),
        F.col("den").cast("bigint").alias("den"),
    )


def season_woba(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stints merged: one rate per player and weighted season, with its denominator."""
    batting, weights = read_inputs(spark, input_dir, "batting", "woba_weights")
    return career.season_rates(batting, weights).drop("num_m")


def career_woba(spark: SparkSession, input_dir: str) -> DataFrame:
    """Career rate as a ratio of sums, total at-bats and last weighted season."""
    batting, weights = read_inputs(spark, input_dir, "batting", "woba_weights")
    return career.career_rates(batting, weights)


def career_from_seasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Career rate as the denominator-weighted mean of season rates."""
    batting, weights = read_inputs(spark, input_dir, "batting", "woba_weights")
    return career.career_from_seasons(career.season_rates(batting, weights))


def team_season_woba(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ratio of sums per team and season, with distinct players and plate appearances."""
    batting, weights = read_inputs(spark, input_dir, "batting", "woba_weights")
    return career.team_season_rates(batting, weights)


def season_batting_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stints merged into one line per player and season, weighted or not."""
    return career.season_totals(read_table(spark, input_dir, "batting"))


def batting_distinct(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct batting row once with how many copies the input held."""
    return cleaning.distinct_with_copies(read_table(spark, input_dir, "batting"))


def era_adjusted_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Career rate over the league rate of the player's seasons, weighted by their denominators.

    League rates are summed as whole billionths, so the result does not depend on
    row order, and a single season gives exactly that season's league rate.
    """
    batting, weights = read_inputs(spark, input_dir, "batting", "woba_weights")
    unit = 1_000_000_000
    league = weights.select(F.col("season").alias("year_id"), F.round(F.col("woba") * unit).cast("bigint").alias("league"))
    rows = career.weighted_rows(batting, weights).join(F.broadcast(league), "year_id")
    sums = rows.groupBy("player_id").agg(
        F.sum("num_m").alias("num_m"), F.sum("den").alias("den"), F.sum(F.col("league") * F.col("den")).alias("league")
    )
    league_woba = F.try_divide(F.col("league").cast("double"), (F.col("den") * unit).cast("double"))
    rated = sums.select("player_id", rates.rate_from_milli(F.col("num_m"), F.col("den")).alias("woba"), league_woba.alias("league_woba"))
    return rated.withColumn("relative_woba", F.try_divide("woba", "league_woba"))


def unweighted_seasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Seasons in batting without weights: rows, distinct players and at-bats left out."""
    batting, weights = read_inputs(spark, input_dir, "batting", "woba_weights")
    missing = batting.join(F.broadcast(weights.select(F.col("season").alias("year_id"))), "year_id", "left_anti")
    per_player = missing.groupBy("year_id", "player_id").agg(
        F.count("*").alias("rows"), F.sum(F.col("ab").cast("bigint")).alias("ab")
    )
    return per_player.groupBy("year_id").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("players"),
        F.coalesce(F.sum("ab"), F.lit(0).cast("bigint")).alias("ab"),
    )


def players_missing_appearances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Players with weighted batting but no appearance rows: rows and at-bats lost."""
    batting, appearances, weights = read_inputs(spark, input_dir, "batting", "appearances", "woba_weights")
    weighted = batting.join(F.broadcast(weights.select(F.col("season").alias("year_id"))), "year_id", "left_semi")
    per_player = weighted.groupBy("player_id").agg(
        F.count("*").alias("rows"),
        F.coalesce(F.sum(F.col("ab").cast("bigint")), F.lit(0).cast("bigint")).alias("ab"),
    )
    seen = appearances.select("player_id").distinct()
    return per_player.join(seen, "player_id", "left_anti")


def approx_distinct_players_per_season(spark: SparkSession, input_dir: str, lg_k: int = 16) -> DataFrame:
    """Distinct players per season from HyperLogLog sketches.

    Sketches are built per partition and merged, so player ids are never
    shuffled; with ``lg_k = 16`` the relative standard error is about 0.4%,
    and small seasons are counted exactly (the sketch keeps a list until it
    fills).  Sketches of two releases can be unioned without rereading rows.
    """
    batting = read_table(spark, input_dir, "batting")
    sketch = F.hll_sketch_agg(F.col("player_id"), lg_k)
    return batting.groupBy("year_id").agg(F.hll_sketch_estimate(sketch).alias("players"))


def validate_batting(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine rows breaking the rate arithmetic; returns the quarantined rows.

    Both tables are partitions of ``<version>/checked``: ``clean=false`` is the
    quarantine (rows with their broken rules) and ``clean=true`` the clean table.
    Each is written on its own, as a write that parts the rows sorts them in memory.
    """
    checked = cleaning.with_reasons(read_table(spark, input_dir, "batting"), BATTING_COUNTS)
    with store.new_version(spark, "validate_batting", output_dir) as folder:
        quarantine, _ = store.materialize_all([
            (checked.where(F.size("reasons") > 0), folder + "/checked/clean=false"),
            (checked.where(F.size("reasons") == 0), folder + "/checked/clean=true"),
        ])
    return quarantine


def merge_batting_updates(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upsert the later release into the stored batting table, which the merged one replaces.

    If ``output_dir`` holds a table from an earlier merge, the release is applied to that
    one, and only the files that hold its keys are read and written; otherwise the input's
    batting table is taken.  Applying a release again changes nothing.
    """
    batting, updates = read_inputs(spark, input_dir, "batting", "batting_updates")
    base = store.stored_at(spark, "merge_batting_updates", output_dir)
    if output_dir and store.current(spark, base):
        apply_updates(updates, base)
    else:
        keyed_table.replace(cleaning.merge_updates(batting, updates), base, cleaning.KEY)
    return keyed_table.read(spark, base, batting.schema)


def apply_updates(updates: DataFrame, base: str, name: str | None = None) -> None:
    """Upsert updates into the keyed batting table in ``base``, in the files that hold their keys."""
    keyed_table.rewrite(base, updates, lambda rows: cleaning.merge_updates(rows, updates), ddl(BATTING), name)
