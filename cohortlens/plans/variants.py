"""Report variants with other rule sets, and the document-form profile.

The variants store their intermediate tables (inductees, positions, careers,
profiles) so that other tools can read them; each run's tables replace the
earlier ones together, and later steps read the stored copy, so a failure late in the
job does not recompute the early aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import ballots, positions, profiles
from cohortlens.options import BY_APPEARANCE, PLAYERS_ONLY, ReportOptions
from cohortlens.sources import files, store
from cohortlens.sources.tables import read_inputs


def _stored_profiles(spark: SparkSession, input_dir: str, opts: ReportOptions, base: str) -> DataFrame:
    b, a, h, w = read_inputs(spark, input_dir, "batting", "appearances", "halloffame", "woba_weights")
    flags, pos, car = store.materialize_all([
        (profiles.flags_part(h, opts).where("inducted"), base + "/inducted_players"),
        (profiles.position_part(a, opts), base + "/player_position"),
        (profiles.career_part(b, w, opts), base + "/career_woba"),
    ])
    return store.materialize(profiles.combine(car, pos, flags, opts), base + "/player_stats")


def overlooked_players_only(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report with DH, an inducted-as-player cohort and outfield from g_of; stores its steps."""
    cols = (("player_id", "string"), ("most_played_position", "string"),
            ("career_woba", "double"), ("players_beaten_percentage", "double"))
    with store.new_version(spark, "overlooked_players_only", output_dir) as folder:
        prof = _stored_profiles(spark, input_dir, PLAYERS_ONLY, folder)
        rep = profiles.report(prof, PLAYERS_ONLY).select(
            "player_id",
            "most_played_position",
            F.col("woba").alias("career_woba"),
            F.col("percentage").alias("players_beaten_percentage"),
        )
        files.write_single_csv(rep, folder + "/report", profiles.report_order(PLAYERS_ONLY.positions))
        return files.read_report_csv(spark, folder + "/report", cols)


def overlooked_by_appearance(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report where the last season comes from appearances and OF beats DH on ties."""
    from cohortlens.plans.report import REPORT_COLUMNS

    b, a, h, w = read_inputs(spark, input_dir, "batting", "appearances", "halloffame", "woba_weights")
    with store.new_version(spark, "overlooked_by_appearance", output_dir) as folder:
        prof = store.shared(profiles.profiles(b, a, h, w, BY_APPEARANCE), folder + "/shared_profiles")
        rep = profiles.report(prof, BY_APPEARANCE).select(*[c for c, _ in REPORT_COLUMNS])
        files.write_single_csv(rep, folder + "/report", profiles.report_order(BY_APPEARANCE.positions))
        return files.read_report_csv(spark, folder + "/report", REPORT_COLUMNS)


def profile_documents(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Document-form profile per player with weighted batting; stores its four steps.

    Position is a ``{k, v}`` struct (NULL without appearances); an inductee
    carries the category of the earliest 'Y' ballot, others 'N' and 'player'.
    """
    opts = PLAYERS_ONLY
    b, a, h, w = read_inputs(spark, input_dir, "batting", "appearances", "halloffame", "woba_weights")
    totals = positions.position_totals(a, "total", zero_nulls=True)
    top = positions.leader(opts.tie_order)
    position_docs = totals.select(
        "player_id", F.struct(top["label"].alias("k"), top["games"].alias("v")).alias("most_played_position")
    )
    with store.new_version(spark, "profile_documents", output_dir) as folder:
        inducted, pos, car = store.materialize_all([
            (ballots.induction_category(h), folder + "/inducted_players"),
            (position_docs, folder + "/player_position"),
            (profiles.career_part(b, w, opts), folder + "/career_woba"),
        ])
        stats = car.join(pos, "player_id", "left").join(inducted, "player_id", "left").select(
            "player_id",
            F.col("woba").alias("career_woba"),
            F.lpad(F.col("last_year").cast("string"), 4, "0").alias("retirement_year"),
            "total_ab",
            "most_played_position",
            F.when(F.col("category").isNotNull(), F.lit("Y")).otherwise(F.lit("N")).alias("inducted"),
            F.coalesce(F.col("category"), F.lit("player")).alias("category"),
        )
        return store.materialize(stats, folder + "/player_stats")
