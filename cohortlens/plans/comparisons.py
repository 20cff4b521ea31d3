"""Comparisons: deliveries of one season, batting before and after a release,
the report variants, and the report at earlier cutoffs against later ballots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import ballots, cleaning, profiles
from cohortlens.options import BY_APPEARANCE, DEFAULT, PLAYERS_ONLY
from cohortlens.plans import documents, lines, report
from cohortlens.sources import store
from cohortlens.sources.tables import read_inputs, read_table

COMPARED_COUNTS = ("ab", "h", "doubles", "triples", "hr")
BACKTEST_CUTOFFS = (1950, 1960, 1970, 1980, 1990, 2000, 2010)


def delivery_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Player seasons that a delivery lacks or whose totals differ between deliveries.

    The batting table, the documents and the text lines are tagged, unioned and
    summed in one aggregate.  Copies count, so a season doubled by a reload shows.
    """
    deliveries = {
        "batting": read_table(spark, input_dir, "batting"),
        "batting_docs": documents.batting_docs_typed(spark, input_dir),
        "raw_lines": lines.route_raw_batting_lines(spark, input_dir).where("year_id is not null"),
    }
    tagged = None
    for name, rows in deliveries.items():
        counts = [F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c) for c in COMPARED_COUNTS]
        part = rows.select("player_id", "year_id", F.lit(name).alias("delivery"), *counts)
        tagged = part if tagged is None else tagged.unionByName(part)
    sums = tagged.groupBy("player_id", "year_id").agg(
        *[F.count_if(F.col("delivery") == d).alias(d) for d in deliveries],
        *[F.sum(F.when(F.col("delivery") == d, F.col(c))).alias(f"{c}_{d}") for d in deliveries for c in COMPARED_COUNTS],
    )

    def differs(c: str) -> F.Column:
        # greatest and least skip the NULL total of a missing delivery.
        totals = [F.col(f"{c}_{d}") for d in deliveries]
        return F.greatest(*totals) != F.least(*totals)

    missing = F.array_compact(F.array(*[F.when(F.col(d) == 0, F.lit(d)) for d in deliveries]))
    differing = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in COMPARED_COUNTS]))
    found = sums.select("player_id", "year_id", missing.alias("missing_from"), differing.alias("differs_in"))
    return found.where((F.size("missing_from") > 0) | (F.size("differs_in") > 0))


def release_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Players whose career figures or place in the report a batting release changes."""
    base = store.job_dir(spark, "release_impact")
    batting, updates, a, h, w = read_inputs(
        spark, input_dir, "batting", "batting_updates", "appearances", "halloffame", "woba_weights"
    )
    before, after, position, flags = store.materialize_all([
        (profiles.career_part(batting, w), base + "/career_before"),
        (profiles.career_part(cleaning.merge_updates(batting, updates), w), base + "/career_after"),
        (profiles.position_part(a), base + "/player_position"),
        (profiles.flags_part(h), base + "/ballot_flags"),
    ])
    figures = ("woba", "total_ab", "last_year", "reported")

    def side(careers: DataFrame, name: str) -> DataFrame:
        named = profiles.report(profiles.combine(careers, position, flags)).select("player_id", F.lit(True).alias("reported"))
        joined = careers.select("player_id", "woba", "total_ab", "last_year").join(named, "player_id", "left")
        return joined.select("player_id", *[F.col(c).alias(f"{c}_{name}") for c in figures])

    both = side(before, "before").join(side(after, "after"), "player_id", "full")
    both = both.fillna(False, ["reported_before", "reported_after"])
    same = F.lit(True)
    for c in figures:
        same = same & F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    return both.where(~same).select("player_id", *[f"{c}_{s}" for c in figures for s in ("before", "after")])


def report_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whom each of the three table-based reports names, at which position, and whether all agree."""
    variants = {"default": DEFAULT, "players_only": PLAYERS_ONLY, "by_appearance": BY_APPEARANCE}
    base = store.job_dir(spark, "report_agreement")
    stored = store.materialize_all(
        [(report.load_profiles(spark, input_dir, opts), f"{base}/{name}") for name, opts in variants.items()]
    )
    named = None
    for (name, opts), prof in zip(variants.items(), stored, strict=True):
        part = report.overlooked_report(prof, opts).withColumn("variant", F.lit(name))
        named = part if named is None else named.unionByName(part)

    def of(name: str, column: str) -> F.Column:
        return F.max(F.when(F.col("variant") == name, F.col(column)))

    columns = [
        of(name, source).alias(f"{name}_{target}")
        for name in variants
        for source, target in (("most_played_position", "position"), ("percentage", "percentage"))
    ]
    agree = (F.count("*") == len(variants)) & (F.min("most_played_position") == F.max("most_played_position"))
    return named.groupBy("player_id").agg(*columns, agree.alias("agree"))


def report_backtest(spark: SparkSession, input_dir: str, cutoffs: tuple[int, ...] = BACKTEST_CUTOFFS) -> DataFrame:
    """Whom the report would have named at earlier cutoffs, and when they were inducted later.

    Only ballots before a cutoff are known at it.  Each (cutoff, position) is a
    position of its own to the ranking, so all cutoffs take one pass.
    """
    b, a, h, w = read_inputs(spark, input_dir, "batting", "appearances", "halloffame", "woba_weights")
    first = ballots.inductions(h).select("player_id", "inducted_year")
    people = profiles.profiles(b, a, h, w).where(F.col("most_played_position").isin(list(DEFAULT.positions)))
    at_cutoff = (
        people.join(first, "player_id", "left")
        .withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs])))
        .where(F.col("last_year") < F.col("cutoff"))
        .withColumn("inducted", F.coalesce(F.col("inducted_year") < F.col("cutoff"), F.lit(False)))
        .withColumn("member", F.col("inducted"))
        .withColumn("most_played_position", F.concat_ws(" ", "cutoff", "most_played_position"))
    )
    shared = store.shared(at_cutoff, store.job_dir(spark, "report_backtest") + "/profiles")
    labels = tuple(f"{c} {p}" for c in cutoffs for p in DEFAULT.positions)
    named = profiles.report(shared, DEFAULT.with_(positions=labels, cutoff=max(cutoffs, default=0)))
    label = F.split("most_played_position", " ")
    return named.join(first, "player_id", "left").select(
        label[0].cast("int").alias("cutoff"),
        "player_id",
        label[1].alias("most_played_position"),
        "woba",
        "percentage",
        F.col("inducted_year").alias("inducted_later"),
    )
