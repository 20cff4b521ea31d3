"""Jobs that publish releases: the corrected batting table as sorted files, and the
report after each delivery of corrections."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import career, cleaning, profiles
from cohortlens.plans.report import REPORT_COLUMNS, write_report
from cohortlens.sources import files, keyed_table, store
from cohortlens.sources.tables import BATTING, read_inputs

REPORTS_AT_ONCE = 4
RELEASE_ORDER = ("player_id", "year_id", "stint", *[c for c, _ in BATTING if c not in cleaning.KEY])


def sorted_batting_release(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, file_rows: int = files.FILE_ROWS
) -> DataFrame:
    """The batting table with its corrections as numbered CSV files that form one sorted table.

    It replaces the release before, as the current version.  Returns the rows as read from
    the files in order, numbered.
    """
    batting, updates = read_inputs(spark, input_dir, "batting", "batting_updates")
    with store.new_version(spark, "sorted_batting_release", output_dir) as folder:
        files.write_sorted_csv(cleaning.merge_updates(batting, updates), folder + "/batting", RELEASE_ORDER, file_rows)
        return files.read_sorted_csv(spark, folder + "/batting", BATTING)


def _month(at: F.Column) -> F.Column:
    """Calendar month in UTC, as 2024-03, whatever the session's time zone."""
    day = F.floor(F.unix_micros(at) / 86_400_000_000).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), day), "yyyy-MM")


class _Careers:
    """Player profiles while deliveries change the rows set apart in the batting table.

    What the other rows add to each player's career is summed up once.
    """

    def __init__(self, spark: SparkSession, table: str, schema, updates: DataFrame, appearances, halloffame, weights):
        folder = store.job_dir(spark, "report_release_history_parts")
        self.weights = weights
        fixed = keyed_table.read(spark, table, schema, apart=False)
        sums, position, flags, players = store.materialize_all([
            (career.career_sums(career.weighted_rows(fixed, weights)), folder + "/fixed_sums"),
            (profiles.position_part(appearances), folder + "/player_position"),
            (profiles.flags_part(halloffame), folder + "/ballot_flags"),
            (updates.select("player_id").distinct(), folder + "/corrected_players"),
        ])
        others = profiles.career_figures(sums.join(players, "player_id", "left_anti"))
        self.others, self.sums, self.position, self.flags = store.materialize_all([
            (profiles.combine(others, position, flags), folder + "/other_profiles"),
            *[(part.join(players, "player_id", "left_semi"), f"{folder}/corrected_{name}")
              for part, name in ((sums, "sums"), (position, "position"), (flags, "flags"))],
        ])

    def profiles(self, corrected: DataFrame, path: str) -> DataFrame:
        """All profiles, with ``corrected`` as the rows set apart; those of corrected players are stored at ``path``."""
        more = career.career_sums(career.weighted_rows(corrected, self.weights))
        careers = profiles.career_figures(career.added_sums(self.sums, more))
        return store.shared(profiles.combine(careers, self.position, self.flags), path).unionByName(self.others)


def report_release_history(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """The report as published before any correction and after each monthly delivery of them.

    Each delivery is merged into the stored batting table.  The rows that any of the
    deliveries corrects are set apart there first, so each rewrites these alone, and the
    careers of all other players are computed once.  Then the report is published as a new
    version named by the month; the one before any delivery is named 'base'.  With an
    ``output_dir``, deliveries published there before are not handled again, so a run that
    stopped goes on where it was.
    """
    base = output_dir.rstrip("/") if output_dir else store.job_dir(spark, "report_release_history")
    table, reports = base + "/batting", base + "/reports"
    batting, updates, a, h, w = read_inputs(
        spark, input_dir, "batting", "batting_updates", "appearances", "halloffame", "woba_weights"
    )
    updates = updates.withColumn("month", _month(F.col("loaded_at")))
    # One row for each delivery.
    months = sorted(r.month for r in updates.select("month").distinct().collect())
    published = {v.name for v in store.versions(spark, reports)}
    todo = [name for name in ("base", *months) if name not in published]
    if todo:
        pending = updates.where(F.col("month").isin(todo))
        if store.current(spark, table):
            keyed_table.rewrite(table, pending, lambda rows: rows, batting.schema, apart=True)
        else:
            keyed_table.replace(batting, table, cleaning.KEY, "base", apart=pending)
        careers = _Careers(spark, table, batting.schema, pending, a, h, w)

    def written(corrected: DataFrame) -> str:
        folder = store.new_folder(reports)
        write_report(careers.profiles(corrected, folder + "/corrected_profiles"), folder + "/report")
        return folder

    # A stored version never changes, so reports are written while later deliveries are merged.
    with ThreadPoolExecutor(max_workers=REPORTS_AT_ONCE) as pool:
        stored = []
        for name in todo:
            if name != "base":
                delivery = updates.where(F.col("month") == name).drop("month")
                keyed_table.rewrite_apart(
                    spark, table, lambda rows, delivery=delivery: cleaning.merge_updates(rows, delivery), batting.schema, name
                )
            corrected = keyed_table.read(spark, table, batting.schema, apart=True)
            stored.append((name, pool.submit(written, corrected)))
        for name, folder in stored:
            store.commit(spark, reports, folder.result(), name)
    releases = store.versions(spark, reports)
    read = [
        files.read_report_csv(spark, v.folder + "/report", REPORT_COLUMNS).select(
            F.lit(v.name).alias("release"), *[c for c, _ in REPORT_COLUMNS], F.lit(v == releases[-1]).alias("is_current")
        )
        for v in releases
    ]
    return reduce(DataFrame.unionByName, read)
