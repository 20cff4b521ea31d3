"""Binary search over a small sorted array column, as native expressions.

``with_count_below(df, value, bounds, size, out)`` adds how many elements of the sorted
array ``bounds`` are strictly below ``value``.  It unrolls ``log2(size)`` steps
of ``get`` and ``when``, so it runs inside whole-stage codegen with no lambda
and no Python.  Used to put rows into value-range buckets and to read an
approximate rank off a quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _steps(size: int) -> list[int]:
    top = 1
    while top * 2 <= size:
        top *= 2
    out = []
    while top >= 1:
        out.append(top)
        top //= 2
    return out


def with_count_below(
    df: DataFrame, value: str, bounds: str, size: int, out: str
) -> DataFrame:
    """Add ``out`` = number of elements of ``bounds`` (length <= size) below ``value``.

    The array must be sorted ascending; NULL elements are never below.
    """
    pos = "__pos"
    df = df.withColumn(pos, F.lit(0))
    for step in _steps(size):
        probe = F.get(F.col(bounds), F.col(pos) + (step - 1))
        df = df.withColumn(
            pos,
            F.when(
                probe.isNotNull() & (probe < F.col(value)), F.col(pos) + step
            ).otherwise(F.col(pos)),
        )
    return df.withColumnRenamed(pos, out)



def count_below(value: Column, bounds: Column, size: int) -> Column:
    """Single-expression form of :func:`with_count_below`.

    Each step reads the previous position twice, so the expression tree has
    ``2 ** log2(size)`` leaves (64 for 64 elements); whole-stage codegen
    evaluates the shared subexpressions once.  Meant for arrays up to a few
    hundred elements; longer arrays use :func:`with_count_below`.
    """
    pos: Column = F.lit(0)
    for step in _steps(size):
        probe = F.get(bounds, pos + F.lit(step - 1))
        hit = F.coalesce(probe < value, F.lit(False))
        pos = pos + F.when(hit, F.lit(step)).otherwise(F.lit(0))
    return pos
