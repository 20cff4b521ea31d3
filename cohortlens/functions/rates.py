"""Weighted on-base average terms as native column expressions.

The weights are ``decimal(6,3)``, so every term is an exact multiple of 1/1000.
Terms are carried as ``bigint`` thousandths ("milli" units): row sums, career
sums and team sums stay exact and independent of partitioning, and the rate is
one double division of two exactly represented integers, which IEEE rounds
correctly.  That is "exact, then rounded to double" without BigDecimal maths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MILLI = 1000

# Linear weight columns of the weights table, in formula order.
WEIGHTS = ("w_bb", "w_hbp", "w_1b", "w_2b", "w_3b", "w_hr")


def weights_milli(weights: DataFrame, season: str = "season") -> DataFrame:
    """One row per season with each weight as integer thousandths (``m_<name>``)."""
    return weights.select(
        F.col(season).alias("year_id"),
        *[(F.col(w) * MILLI).cast("bigint").alias(f"m_{w[2:]}") for w in WEIGHTS],
    )


def _count(name: str, zero_nulls: bool) -> Column:
    c = F.col(name).cast("bigint")
    return F.coalesce(c, F.lit(0).cast("bigint")) if zero_nulls else c


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name).cast("bigint"), F.lit(0).cast("bigint"))


def num_milli(null_counts: str = "skip", hits_only: bool = False) -> Column:
    """Numerator in thousandths for one batting row joined to its weights.

    num = wBB*(BB-IBB) + wHBP*HBP + w1B*(H-2B-3B-HR) + w2B*2B + w3B*3B + wHR*HR

    With ``null_counts='skip'`` NULL ibb and hbp count 0 and a NULL bb, h,
    doubles, triples or hr makes the whole term NULL (so sums skip it).  With
    ``'zero'`` every NULL reads 0.  ``hits_only`` leaves out walks and hit by
    pitch, as the text-line records carry no such fields.
    """
    z = null_counts == "zero"
    h, d, t, hr = (_count(c, z) for c in ("h", "doubles", "triples", "hr"))
    hits = (
        F.col("m_1b") * (h - d - t - hr)
        + F.col("m_2b") * d
        + F.col("m_3b") * t
        + F.col("m_hr") * hr
    )
    if hits_only:
        return hits
    bb = _count("bb", z)
    return F.col("m_bb") * (bb - _zero("ibb")) + F.col("m_hbp") * _zero("hbp") + hits


def den(null_counts: str = "skip", hits_only: bool = False) -> Column:
    """Denominator: AB + BB - IBB + HBP + SF (or AB alone for hits-only records).

    With ``'skip'`` a NULL ab or bb makes it NULL; ibb, hbp and sf count 0.
    """
    z = null_counts == "zero"
    ab = _count("ab", z)
    if hits_only:
        return ab
    return ab + _count("bb", z) - _zero("ibb") + _zero("hbp") + _zero("sf")


def rate_from_milli(num_sum: Column, den_sum: Column, zero_rate: float | None = 0.0) -> Column:
    """``num_sum / 1000 / den_sum`` rounded once to double; ``zero_rate`` when den is 0.

    Both operands are exact doubles below 2**53, so the IEEE quotient is the
    correctly rounded exact ratio.  A NULL sum (no terms) counts as 0.
    """
    n = F.coalesce(num_sum, F.lit(0).cast("bigint")).cast("double")
    d = F.coalesce(den_sum, F.lit(0).cast("bigint"))
    ratio = F.try_divide(n, (d * MILLI).cast("double"))
    zero = F.lit(zero_rate).cast("double")
    return F.when(d == 0, zero).otherwise(ratio)


def milli_to_double(num: Column) -> Column:
    """The double nearest an exact thousandths value."""
    return num.cast("double") / F.lit(float(MILLI))


# Bits of a fixed-point part, and parts a value: down to 2**-130, below the last bit
# of any non-zero ratio of thousandths to a count under 2**53.
_PART_BITS, _PARTS = 26, 5


def _mean_of_parts(sums, n):
    total = 0
    for part in sums:
        total = (total << _PART_BITS) + part
    return total / (n << (_PART_BITS * _PARTS))


def exact_mean(rate: Column) -> Column:
    """Aggregate: the exact mean of rates, rounded once to double, whatever the row order.

    Each rate is cut into whole numbers of 26 bits, which sum exactly; only the
    finished sums of a group are put together in Python.  Rates lie within 2**36.
    """
    sums, rest = [], rate
    for _ in range(_PARTS):
        scaled = rest * F.lit(float(1 << _PART_BITS))
        part = scaled.cast("bigint")
        sums.append(F.sum(part))
        rest = scaled - part.cast("double")
    return F.udf(_mean_of_parts, "double")(F.array(*sums), F.count(rate))


def percentage(part: Column, whole: Column) -> Column:
    """``(part / whole) * 100`` with the division first; 0.0 when whole is 0."""
    ratio = F.try_divide(part.cast("double"), whole.cast("double"))
    return F.when(whole == 0, F.lit(0.0)).otherwise(ratio * F.lit(100.0))
