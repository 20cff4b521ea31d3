"""Jobs over raw text lines: routing, quarantine, line-based profiles and the
hits-only report emitted as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import rates
from cohortlens.functions.formatting import report_line
from cohortlens.operators import ballots, career, lines, positions, profiles
from cohortlens.operators.folding import Fold, fold_records
from cohortlens.options import DEFAULT, TIE_ORDER_OF_FIRST
from cohortlens.sources import files, store
from cohortlens.sources.tables import read_inputs, read_table


def route_raw_batting_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """7-field lines as typed batting records."""
    return lines.batting_records(lines.classify(read_table(spark, input_dir, "raw_lines")))


def route_raw_appearance_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """22-field lines as typed appearance records (first sixteen fields)."""
    return lines.appearance_records(lines.classify(read_table(spark, input_dir, "raw_lines")))


def raw_lines_rejects(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lines that are neither kind of record, with the reason; stored as a quarantine table."""
    rej = lines.rejects(lines.classify(read_table(spark, input_dir, "raw_lines")))
    with store.new_version(spark, "raw_lines_rejects", output_dir) as folder:
        return store.materialize(rej, folder + "/quarantine")


def line_profiles(raw: DataFrame, halloffame: DataFrame, weights: DataFrame) -> DataFrame:
    """Profiles from text-line records, folded per player.

    The lines are read once.  Records of both kinds are summed per player and
    season, then folded per player.  A season joins the rate (hits-only terms)
    only when weighted and its at-bats are positive; at-bats and last season
    cover every batting record.  Outfield is LF+CF+RF; OF wins ties over DH;
    players need records of both kinds.
    """
    records = lines.all_records(lines.classify(raw))
    rows = career.weighted_rows(records, weights, null_counts="zero", hits_only=True, keep_unweighted=True)
    zero = F.lit(0).cast("bigint")
    games = {c: F.coalesce(F.col(c).cast("bigint"), zero) for c in ("g_c", "g_p", "g_1b", "g_2b", "g_3b", "g_ss", "g_dh")}
    games["g_of"] = positions.outfield_games("parts", zero_nulls=True)
    seasons = rows.groupBy("player_id", "year_id", "is_batting").agg(
        F.sum("num_m").alias("num_m"),
        F.sum("den").alias("den"),
        F.coalesce(F.sum(F.col("ab").cast("bigint")), zero).alias("ab"),
        F.bool_or("weighted").alias("weighted"),
        *[F.sum(v).alias(k) for k, v in games.items()],
    )
    counted = F.col("is_batting") & F.col("weighted") & (F.col("den") > 0)
    folded = seasons.groupBy("player_id").agg(
        F.sum(F.when(counted, F.col("num_m"))).alias("num_m"),
        F.sum(F.when(counted, F.col("den"))).alias("den"),
        F.sum("ab").alias("total_ab"),
        F.max(F.when(F.col("is_batting"), F.col("year_id"))).alias("last_year"),
        F.count_if(F.col("is_batting")).alias("__bat"),
        F.count_if(~F.col("is_batting")).alias("__app"),
        *[F.sum(c).alias(c) for c in games],
    ).where((F.col("__bat") > 0) & (F.col("__app") > 0))
    top = positions.leader(TIE_ORDER_OF_FIRST)
    flags = ballots.induction_flags(halloffame)
    joined = folded.join(flags, "player_id", "left")
    return joined.select(
        "player_id",
        top["label"].alias("most_played_position"),
        top["games"].alias("games"),
        F.col("last_year").cast("int").alias("last_year"),
        rates.rate_from_milli(F.col("num_m"), F.col("den")).alias("woba"),
        F.col("total_ab").cast("bigint").alias("total_ab"),
        F.coalesce("inducted", F.lit(False)).alias("inducted"),
        F.coalesce("member", F.lit(False)).alias("member"),
    )


def raw_line_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per-player profile from the text lines: position, last season, hits-only rate."""
    raw, hof, w = read_inputs(spark, input_dir, "raw_lines", "halloffame", "woba_weights")
    prof = line_profiles(raw, hof, w)
    return prof.select(
        "player_id", "most_played_position", "last_year", "woba", "total_ab",
        F.when(F.col("inducted"), F.lit("Y")).otherwise(F.lit("N")).alias("inducted"),
    )


def overlooked_hits_only(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """The report from text lines using hits alone, written as headerless text lines."""
    raw, hof, w = read_inputs(spark, input_dir, "raw_lines", "halloffame", "woba_weights")
    with store.new_version(spark, "overlooked_hits_only", output_dir) as folder:
        rep = profiles.report(store.shared(line_profiles(raw, hof, w), folder + "/shared_profiles"), DEFAULT)
        out = rep.select(
            report_line(F.col("player_id"), F.col("most_played_position"), F.col("woba"), F.col("percentage")).alias("line")
        )
        files.write_lines(out, folder + "/lines")
        return files.read_lines(spark, folder + "/lines")


class Continuity(Fold):
    """How unbroken a career was, from the years of a player's batting and appearance records."""

    SCHEMA = "player_id string, seasons bigint, longest_run bigint, fielding_only bigint"

    def start(self):
        return set(), set()

    def add(self, state, record):
        if record["year_id"] is not None:
            state[not record["is_batting"]].add(record["year_id"])
        return state

    def merge(self, state, other):
        return state[0] | other[0], state[1] | other[1]

    def finish(self, key, state):
        batting, fielding = state
        if not batting or not fielding:
            return None
        longest = run = 0
        for year in sorted(batting):
            run = run + 1 if year - 1 in batting else 1
            longest = max(longest, run)
        return key, len(batting), longest, len(fielding - batting)


def player_record_fold(spark: SparkSession, input_dir: str, fold: Fold | None = None, schema: str = Continuity.SCHEMA) -> DataFrame:
    """All text-line records of each player, of both kinds, reduced with a fold of the user's.

    A record has ``player_id``, ``year_id``, ``is_batting`` and the fields of its kind; those of
    the other kind are None.  By default the fold tells how unbroken each career was.
    """
    records = lines.all_records(lines.classify(read_table(spark, input_dir, "raw_lines")))
    if fold is None:
        records = records.select("player_id", "year_id", "is_batting")
    return fold_records(records, "player_id", fold or Continuity(), schema)
