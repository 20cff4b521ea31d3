"""Positions of regular-expression matches as Spark column expressions.

Spark returns the matched texts but not where they stand.  The text between matches,
from a split at the same pattern, gives the positions: each match begins after all
earlier gaps and matches.  Lengths count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once a row however often `use` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """For each array entry, the sum up to and including it; in blocks, so that long arrays stay cheap."""

    def scan(part: Column) -> Column:
        return F.aggregate(
            part,
            F.array().cast("array<long>"),
            lambda done, x: F.concat(done, F.array(x + F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)))),
        )

    def joined(blocks: Column) -> Column:
        sums = scan(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return F.flatten(
            F.zip_with(
                blocks,
                F.concat(F.array(F.lit(0).cast("long")), F.slice(sums, 1, F.size(blocks) - 1)),
                lambda b, before: F.transform(b, lambda x: x + before),
            )
        )

    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_BLOCK))
    return let(F.transform(starts, lambda i: scan(F.slice(numbers, i, _BLOCK))), joined)


def matches(text: Column, pattern: str) -> Column:
    """array<struct<start, end, value>> of the leftmost non-overlapping matches; end is exclusive."""

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        ends = running_totals(F.zip_with(gaps, found, lambda g, m: (F.length(g) + F.length(m)).cast("long")))
        return F.zip_with(
            found, ends, lambda m, e: F.struct((e - F.length(m)).alias("start"), e.alias("end"), m.alias("value"))
        )

    none = F.array().cast("array<struct<start:long,end:long,value:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) == 0, none).otherwise(placed(m)))


def listed(found: Column) -> Column:
    """Spans (start, rank, end, kind, ...) as kind:start:end, by start and then rank, joined by commas."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
