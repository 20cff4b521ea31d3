"""Stored tables in which a small change rewrites few files.

Rows are grouped by the hash of their key, and each group has files of its own.  A
version of the table is a list of groups with the folder that holds each.  A change
finds the groups of its keys, reads and writes these alone, and the new version points
to the older folders for all others.

If it is known which keys the next changes have, their rows can be set apart from all
groups.  Then each of these changes reads and writes them alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources import store

#: Rows that a group holds on average when a table is first stored.
GROUP_ROWS = 1_000_000
LEAST_GROUPS = 16
#: Stands for the group of the rows set apart, which may have any key.
APART = -1


def _group(key, groups: int):
    return F.pmod(F.xxhash64(*key), F.lit(groups)).cast("int")


def _set_apart(grouped: DataFrame, key, keys: DataFrame) -> DataFrame:
    """Grouped rows, those of ``keys`` in the group APART; one shuffle by group serves this and the files."""
    marks = keys.select(*key, "key_group").distinct().withColumn("is_mark", F.lit(True))
    rows = grouped.withColumn("is_mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    # A key's mark comes before its rows.
    of_key = Window.partitionBy("key_group", *key).orderBy(F.desc("is_mark"))
    marked = rows.repartition("key_group").withColumn("is_apart", F.first("is_mark").over(of_key)).where(~F.col("is_mark"))
    group = F.when(F.col("is_apart"), F.lit(APART)).otherwise(F.col("key_group"))
    return marked.withColumn("key_group", group).select(*grouped.columns)


def _write(rows: DataFrame, key, groups: int, folder: str, apart: DataFrame | None = None) -> list[tuple]:
    """Store rows by group, those of the keys ``apart`` on their own; (group, folder) for each group that has any."""
    grouped = rows.withColumn("key_group", _group(key, groups))
    if apart is None:
        # A rebalanced shuffle splits a group that one heavy key makes large into several files.
        grouped = grouped.hint("rebalance", "key_group")
    else:
        grouped = _set_apart(grouped, key, apart.withColumn("key_group", _group(key, groups)))
    grouped.write.partitionBy("key_group").parquet(folder + "/rows")
    stored = rows.sparkSession.read.schema(T.StructType([*rows.schema, T.StructField("key_group", T.IntegerType())])).parquet(folder + "/rows")
    return [(r.key_group, f"{folder}/rows/key_group={r.key_group}") for r in stored.select("key_group").distinct().collect()]


def _write_list(spark: SparkSession, files: list[tuple], key, groups: int, folder: str) -> None:
    rows = [(g, path, groups, list(key)) for g, path in files] or [(None, None, groups, list(key))]
    spark.createDataFrame(rows, "key_group int, folder string, groups int, key array<string>").coalesce(1).write.parquet(folder + "/groups")


def replace(
    rows: DataFrame, base: str, key, name: str | None = None, groups: int | None = None, apart: DataFrame | None = None
) -> None:
    """Store ``rows`` as the current version of the table in ``base``, grouped by the columns ``key``.

    ``groups`` is a property of the table: more groups mean smaller files and smaller
    rewrites.  By default a group gets about a million rows.  Rows of the keys ``apart`` are
    set apart for ``rewrite_apart``.
    """
    spark = rows.sparkSession
    if groups is None:
        groups = max(LEAST_GROUPS, -(-rows.count() // GROUP_ROWS))
    with store.new_version(spark, "keyed_table", base, name) as folder:
        _write_list(spark, _write(rows, key, groups, folder, apart), key, groups, folder)


def _groups(spark: SparkSession, base: str) -> list:
    """The current version's list of groups: one small row for each."""
    return spark.read.parquet(store.current(spark, base) + "/groups").collect()


def rewrite(
    base: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame], schema, name: str | None = None, apart: bool = False
) -> list[int]:
    """Apply ``change`` to the rows of the table in ``base`` whose group holds any of ``keys``.

    ``change`` gets these rows and returns what takes their place; it may add, alter and drop
    rows of the given keys and must pass on all others.  With ``apart``, the rows of ``keys``
    are then set apart for ``rewrite_apart``.  Rows set apart before return to their groups.
    Returns the groups rewritten.
    """
    spark = keys.sparkSession
    listed = _groups(spark, base)
    groups, key = listed[0].groups, listed[0].key
    touched = {r[0] for r in keys.select(_group(key, groups)).distinct().collect()}
    if touched:
        touched.add(APART)
    held = [r.folder for r in listed if r.key_group in touched]
    with store.new_version(spark, "keyed_table", base, name) as folder:
        written = _write(change(_read(spark, held, schema)), key, groups, folder, keys if apart else None) if touched else []
        same = [(r.key_group, r.folder) for r in listed if r.folder and r.key_group not in touched]
        _write_list(spark, same + written, key, groups, folder)
    return sorted(touched - {APART})


def rewrite_apart(
    spark: SparkSession, base: str, change: Callable[[DataFrame], DataFrame], schema, name: str | None = None
) -> None:
    """Apply ``change`` to the rows set apart in the table in ``base``; all others stay in their files.

    ``change`` may add, alter and drop rows of the keys that were set apart.
    """
    listed = _groups(spark, base)
    with store.new_version(spark, "keyed_table", base, name) as folder:
        change(read(spark, base, schema, apart=True)).write.parquet(folder + "/apart")
        same = [(r.key_group, r.folder) for r in listed if r.folder and r.key_group != APART]
        _write_list(spark, [*same, (APART, folder + "/apart")], listed[0].key, listed[0].groups, folder)


def _read(spark: SparkSession, folders: list[str], schema) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read(spark: SparkSession, base: str, schema, apart: bool | None = None) -> DataFrame:
    """The current version of the table in ``base``; with ``apart``, only the rows set apart, or only all others."""
    listed = [r for r in _groups(spark, base) if r.folder and apart in (None, r.key_group == APART)]
    return _read(spark, [r.folder for r in listed], schema)
