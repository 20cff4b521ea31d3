"""Fixed-decimal rendering of report values.

A double such as 2.675 is really 2.67499999999999982236431605997495353221893310546875,
and the report rounds that exact value half away from zero.  Java's formatter
(and so ``format_string``/``format_number``) rounds the shortest decimal
representation instead, and Spark's decimal casts start from the same string,
so the exact rule needs the binary expansion.  Python's ``decimal`` gives it;
this is a small vectorised helper applied only to report rows.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(value: float, places: int) -> str | None:
    """``value`` rounded half away from zero at ``places`` decimals, as text."""
    if value is None or pd.isna(value):
        return None
    q = Decimal(1).scaleb(-places)
    return str(Decimal(value).quantize(q, rounding=ROUND_HALF_UP))


def _line_udf():
    # Built per call so the function travels by value to Python workers and
    # needs nothing from this package there.
    def lines(player: pd.Series, position: pd.Series, woba: pd.Series, pct: pd.Series) -> pd.Series:
        from decimal import ROUND_HALF_UP, Decimal

        q6, q2 = Decimal("0.000001"), Decimal("0.01")

        def fx(v, q):
            if v is None or v != v:
                return None
            return str(Decimal(v).quantize(q, rounding=ROUND_HALF_UP))

        return pd.Series(
            [f"{a},{b},{fx(c, q6)},{fx(d, q2)}" for a, b, c, d in zip(player, position, woba, pct)],
            dtype=object,
        )

    return F.pandas_udf(lines, "string")


def report_line(player: Column, position: Column, woba: Column, pct: Column) -> Column:
    """``id,position,woba(6 decimals),percentage(2 decimals)`` without spaces, one
    vectorised (Arrow-batched) pass per batch of report rows."""
    return _line_udf()(player, position, woba, pct)
