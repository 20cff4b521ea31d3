"""Deduplication, validation and the upsert of later batting releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("player_id", "year_id", "stint")


def distinct_with_copies(df: DataFrame) -> DataFrame:
    """Each distinct row once with ``copies``; grouping treats NULL as equal to NULL.

    Grouping on every column is one partial aggregate: a row repeated many
    times collapses map-side before the shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


# Arithmetic rules a batting row must satisfy, in reporting order.
RULES = ("negative_count", "extra_base_over_hits", "ibb_over_bb", "hits_over_ab")


def broken_rules(counts) -> F.Column:
    """Array of the rule names a row breaks; NULL comparisons break nothing."""
    c = F.col
    checks = {
        "negative_count": F.greatest(*[F.coalesce(c(x) < 0, F.lit(False)) for x in counts]),
        "extra_base_over_hits": F.coalesce(c("doubles") + c("triples") + c("hr") > c("h"), F.lit(False)),
        "ibb_over_bb": F.coalesce(c("ibb") > c("bb"), F.lit(False)),
        "hits_over_ab": F.coalesce(c("h") > c("ab"), F.lit(False)),
    }
    arr = F.array(*[F.when(checks[r], F.lit(r)) for r in RULES])
    return F.filter(arr, lambda x: x.isNotNull())


def with_reasons(batting: DataFrame, counts) -> DataFrame:
    return batting.withColumn("reasons", broken_rules(counts))


def current_updates(updates: DataFrame, columns) -> DataFrame:
    """The current version of each key: the update row with the greatest ``loaded_at``.

    ``max`` over a struct led by ``loaded_at`` is a partial aggregate with a
    total order, so the pick is deterministic (ties go to the greatest row,
    compared in table order) and exact redeliveries collapse.
    """
    payload = [c for c in columns if c not in KEY]
    latest = F.max(F.struct("loaded_at", *payload, "change")).alias("v")
    return updates.groupBy(*KEY).agg(latest).select(
        *KEY, "v.loaded_at", "v.change", *[F.col(f"v.{c}").alias(c) for c in payload]
    )


def merge_updates(batting: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert on (player_id, year_id, stint): 'U' replaces every row of the key
    with the update, 'D' removes the key, untouched rows stay as given."""
    cols = batting.columns
    current = current_updates(updates, cols)
    kept = batting.join(current.select(*KEY), list(KEY), "left_anti")
    upserts = current.where(F.col("change") == "U").select(*cols)
    return kept.unionByName(upserts)
