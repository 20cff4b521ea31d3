"""Ranking rows against a benchmark cohort, at scale.

The report needs, per position, order statistics of the cohort (the value at
rank ``ceil(q*n)``) and for other rows the number of cohort members strictly
below them.  A window over ``partitionBy(position)`` would sort each position
in one task (there are only a handful of positions), and a theta join on
``member.value < row.value`` would enumerate every pair in a position.

Instead values are cut into ranges:

1. ``value_bounds``: ``percentile_approx`` over the distinct values of each
   group gives ``buckets - 1`` cut points.  The result has one small array per
   group, a size bounded by construction, so it is broadcast.
2. ``with_bucket``: a row's bucket is the number of cut points below its value
   (an unrolled binary search, native expressions).  Equal values share a
   bucket and every value of a lower bucket is strictly smaller.
3. Counting happens inside ``(group, bucket)`` windows, which are many and
   balanced, and per-bucket totals (again ``groups x buckets`` rows) give each
   bucket's offset through a broadcast join.

Values are first reduced to one row per distinct ``(group, value)`` with the
member count, so a value repeated by many rows is one row and cannot skew a
bucket.  The cut points only steer the work: any fixed cut points give the exact
counts.  Quantile cut points are checkpointed so that they stay fixed; for
rates a fixed-width bucket (a function of the value alone) needs no sketch.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.search import count_below

BUCKETS = 64
ACCURACY = 10000
# Fixed-width buckets for rates: 1/1024 wide (exact in binary), clipped to
# [-4, 4], so at most 8193 buckets per group.
RATE_WIDTH = 1.0 / 1024
RATE_SPAN = 4096
# Pairs that one task of a pair join writes, about.
TASK_PAIRS = 5_000_000


def value_bounds(
    df: DataFrame, group: str, value: str, buckets: int = BUCKETS, accuracy: int = ACCURACY
) -> DataFrame:
    """``group, __bounds``: ``buckets - 1`` approximate quantile cut points per group.

    The sketch's merge order is not fixed, so a recomputed stage could get
    other cut points; the small table (one array per group) is therefore
    checkpointed to the session's checkpoint folder, and every use, including
    recomputation after a lost executor, sees the same cut points.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(group).agg(
        F.percentile_approx(F.col(value), fractions, accuracy).alias("__bounds")
    )
    return bounds.checkpoint(eager=True)


def with_bucket(
    df: DataFrame, bounds: DataFrame, group: str, value: str, buckets: int = BUCKETS
) -> DataFrame:
    """Add ``__bucket`` by the group's cut points (bounded table, broadcast)."""
    joined = df.join(F.broadcast(bounds), group)
    bucket = count_below(F.col(value), F.col("__bounds"), buckets - 1)
    return joined.select(*df.columns, bucket.alias("__bucket"))


def with_fixed_bucket(df: DataFrame, value: str, width: float, span: int) -> DataFrame:
    """Add ``__bucket = floor(value / width)`` clipped to ``[-span, span]``.

    A deterministic, monotone bucket for values of known scale (rates): no
    sketch pass, at most ``2 * span + 1`` buckets per group, and values beyond
    the span share the edge buckets.
    """
    b = F.floor(F.col(value) / F.lit(width))
    clipped = F.least(F.greatest(b, F.lit(-span)), F.lit(span)).cast("int")
    return df.withColumn("__bucket", clipped)


def _offsets(bucketed: DataFrame, group: str, total: str) -> DataFrame:
    """Per ``(group, bucket)``: members in lower buckets (``__offset``) and group size ``n``."""
    per_bucket = bucketed.groupBy(group, "__bucket").agg(F.max(total).alias("__in_bucket"))
    w = Window.partitionBy(group).orderBy("__bucket")
    return per_bucket.select(
        group,
        "__bucket",
        F.coalesce(
            F.sum("__in_bucket").over(w.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("bigint"),
        ).alias("__offset"),
        F.sum("__in_bucket").over(Window.partitionBy(group)).alias("n"),
    )


def members_below(
    df: DataFrame,
    group: str,
    value: str,
    member: str,
    buckets: int = BUCKETS,
    accuracy: int = ACCURACY,
    width: float | None = None,
    span: int = RATE_SPAN,
) -> DataFrame:
    """Per distinct ``(group, value)``: ``at`` members with that value, ``below`` members
    strictly below it, and the group's member count ``n``.

    ``member`` is a boolean column; rows with a NULL value are ignored.  Buckets
    come from quantile cut points, or, when ``width`` is given, from fixed-width
    value ranges (one pass less, for values of known scale).  ``group`` should
    have few values (positions): the per-bucket offsets table has one row per
    occupied (group, bucket) and is broadcast.
    """
    rows = df.where(F.col(value).isNotNull())
    if width is not None:
        # The bucket is a function of the value, so it joins the grouping key
        # and the distinct values arrive already placed.
        bucketed = (
            with_fixed_bucket(rows, value, width, span)
            .groupBy(group, "__bucket", value)
            .agg(F.count_if(F.col(member)).alias("at"))
        )
    else:
        distinct = rows.groupBy(group, value).agg(F.count_if(F.col(member)).alias("at"))
        bucketed = with_bucket(
            distinct, value_bounds(distinct, group, value, buckets, accuracy), group, value, buckets
        )
    w = Window.partitionBy(group, "__bucket")
    counted = bucketed.select(
        group,
        value,
        "__bucket",
        "at",
        F.coalesce(
            F.sum("at").over(w.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("bigint"),
        ).alias("__below_in"),
        F.sum("at").over(w).alias("__in_bucket_total"),
    )
    offsets = _offsets(counted, group, "__in_bucket_total")
    return counted.join(F.broadcast(offsets), [group, "__bucket"]).select(
        group,
        value,
        "at",
        (F.col("__offset") + F.col("__below_in")).alias("below"),
        "n",
    )


def nearest_rank(q: float, n: F.Column) -> F.Column:
    """ceil(q*n) for the decimal number that ``q`` is written as: 0.07 of 100 is rank 7.

    The product of doubles can lie just above the whole number and give one rank more.
    """
    return F.ceil(F.lit(Decimal(repr(float(q)))) * n.cast("decimal(19,0)")).cast("bigint")


def order_statistic(counts: DataFrame, group: str, value: str, q: float) -> DataFrame:
    """``group, n, k, <value>``: the member value at ascending rank ``k = ceil(q*n)``.

    ``counts`` is the output of :func:`members_below`.  The k-th smallest is the
    smallest value whose members-at-or-below count reaches k.  Groups without
    members give no row.
    """
    k = nearest_rank(q, F.col("n"))
    reached = counts.where((F.col("at") > 0) & (F.col("below") + F.col("at") >= k))
    return reached.groupBy(group).agg(
        F.first("n").alias("n"), F.first(k).alias("k"), F.min(value).alias(value)
    ).where(F.col("n") > 0)


def rank_members(
    members: DataFrame,
    group: str,
    value: str,
    tiebreak: str,
    buckets: int = BUCKETS,
    accuracy: int = ACCURACY,
    width: float | None = None,
    span: int = RATE_SPAN,
    prefix: int = 2,
) -> DataFrame:
    """``members`` plus ``rank``: 1-based position within the group by (value, tiebreak).

    rank = members strictly below the value (:func:`members_below`, over
    distinct values) + members with the same value and a smaller ``tiebreak``
    + 1.  Ties are ranked inside ranges of the tiebreak's first ``prefix``
    characters (prefix order agrees with string order), with offsets per
    range, so a value shared by a great many members is spread over many
    tasks instead of sorted in one.
    """
    flagged = members.select(group, value, F.lit(True).alias("__m"))
    below = members_below(flagged, group, value, "__m", buckets, accuracy, width, span).select(
        group, value, F.col("below").alias("__below")
    )
    keyed = members.withColumn("__pre", F.substring(F.col(tiebreak), 1, prefix))
    w = Window.partitionBy(group, value, "__pre")
    ranked = keyed.select(
        *members.columns,
        "__pre",
        F.row_number().over(w.orderBy(tiebreak)).alias("__rn"),
        F.count("*").over(w).alias("__in_range"),
    )
    ranges = ranked.groupBy(group, value, "__pre").agg(F.max("__in_range").alias("__in_range"))
    tie_offsets = ranges.select(
        group,
        value,
        "__pre",
        F.coalesce(
            F.sum("__in_range").over(
                Window.partitionBy(group, value).orderBy("__pre").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0).cast("bigint"),
        ).alias("__tie_offset"),
    )
    out = ranked.join(tie_offsets, [group, value, "__pre"]).join(below, [group, value])
    rank = F.col("__below") + F.col("__tie_offset") + F.col("__rn")
    return out.select(*members.columns, rank.cast("int").alias("rank"))


def pairs_below(
    rows: DataFrame,
    members: DataFrame,
    group: str,
    value: str,
    buckets: int = 32,
    accuracy: int = ACCURACY,
    task_pairs: int = TASK_PAIRS,
) -> DataFrame:
    """Every (row, member) of the same group with ``member.value < row.value``.

    Both sides get value-range buckets from the members' cut points.  A row is
    replicated to its own and every lower bucket and equi-joined with members on
    ``(group, bucket)``; lower buckets match outright and only the row's own
    bucket needs the value test.  Work is the output size plus one bucket per
    row, never all pairs of a group.  The output is far larger than both sides,
    so the number of tasks follows the pairs, not the bytes read: rows are also
    cut into slices, each of which meets a copy of the bucket's members.  The
    members' value comes out as ``member_<value>``; other column names of the two
    sides must not clash except ``group``.
    """
    bounds = value_bounds(members.select(group, F.col(value).alias("__v")), group, "__v", buckets, accuracy)
    mb = with_bucket(members, bounds, group, value, buckets)
    rb = with_bucket(rows, bounds, group, value, buckets)
    rb = rb.withColumn("__own", F.col("__bucket")).withColumn(
        "__bucket", F.explode(F.sequence(F.lit(0), F.col("__own")))
    )
    m = mb.withColumnRenamed(value, f"member_{value}")
    sizes = rows.groupBy(group).agg(F.count("*").alias("r")).join(members.groupBy(group).agg(F.count("*").alias("m")), group)
    pairs = sizes.agg(F.sum(F.col("r") * F.col("m"))).first()[0] or 0
    slices, tasks = pairs // (task_pairs * buckets) + 1, pairs // task_pairs + 1
    cell = [group, "__bucket", "__slice"]
    rb = rb.withColumn("__slice", F.pmod(F.xxhash64(*rows.columns), F.lit(slices)).cast("int")).repartition(tasks, *cell)
    m = m.withColumn("__slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).repartition(tasks, *cell)
    joined = rb.join(m, cell)
    keep = (F.col("__bucket") < F.col("__own")) | (F.col(f"member_{value}") < F.col(value))
    return joined.where(keep).drop("__bucket", "__slice", "__own")
