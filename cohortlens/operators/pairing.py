"""Joins in which a key has many rows on both sides.

The result then has the product of the two counts for that key, and one task would make
all of it.  Such keys are found first and joined in cells: the rows of either side are
dealt into parts, and each pair of parts is a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that meet in a cell, from either side.
CELL_ROWS = 1000


def join_pairs(left: DataFrame, right: DataFrame, key: str, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Every pair of a left and a right row with equal ``key``, which is not NULL.

    The sides share no column but the key.  Equal rows pair separately.  A key whose pairs
    would fill more than one cell is dealt into cells; all others take a plain join.
    """
    sizes = left.groupBy(key).agg(F.count("*").alias("__l")).join(right.groupBy(key).agg(F.count("*").alias("__r")), key)
    large = sizes.where(F.col("__l") * F.col("__r") > cell_rows * cell_rows).select(
        key, F.ceil(F.col("__l") / cell_rows).alias("__l_parts"), F.ceil(F.col("__r") / cell_rows).alias("__r_parts")
    )
    small = left.join(large, key, "left_anti").join(right.join(large, key, "left_anti"), key)
    cells = _dealt(left, large, key, "__l", "__r", cell_rows).join(_dealt(right, large, key, "__r", "__l", cell_rows), [key, "__l_part", "__r_part"])
    return small.unionByName(cells.select(small.columns))


def _dealt(side: DataFrame, large: DataFrame, key: str, own: str, other: str, cell_rows: int) -> DataFrame:
    """Rows of the large keys, each in one part of its own side and in every part of the other."""
    columns = side.columns
    # Equal rows are counted and spread by number, so a part depends on the data alone, not on the order it came in.
    counted = side.join(large, key).groupBy(*columns, "__l_parts", "__r_parts").agg(F.count("*").alias("__copies"))
    runs = counted.withColumn("__run", F.explode(F.sequence(F.lit(0), F.floor((F.col("__copies") - 1) / cell_rows))))
    in_run = F.least(F.lit(cell_rows), F.col("__copies") - F.col("__run") * cell_rows)
    copies = runs.withColumn("__copy", F.explode(F.sequence(F.lit(1), in_run)))
    part = F.pmod(F.xxhash64(*columns, "__run", "__copy"), F.col(f"{own}_parts"))
    each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_parts") - 1))
    return copies.withColumn(f"{own}_part", part).withColumn(f"{other}_part", each).select(*columns, "__l_part", "__r_part")
