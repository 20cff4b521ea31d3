"""Secrets in texts: known forms, and strings that look random.

Known forms are found by patterns.  Other long strings of letters and digits go through
a battery of randomness tests for the alphabet they seem to be written in: chi-squared
uniformity of the characters, runs above and below the alphabet's middle, and serial
correlation of neighbours.  Ordinary strings (names, paths, joined words) use characters
as unevenly as language does; a string is reported when that explanation is rejected and
no other test speaks against randomness.  Long strings carry more evidence than short
ones, so the share of false reports is controlled within each class of lengths
(Benjamini-Hochberg) over all candidates of the corpus.

Everything is a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.spans import let, matches

FALSE_SHARE = 0.01
LEAST_CHARS = 20
LENGTH_CLASSES = (20, 28, 40, 64, 128)
BASE_KINDS = ("assign", "access", "hex")
_ASSIGN = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
_ACCESS = r"AKIA[A-Z0-9]{16,}+"
_HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
# A whole run of the characters, with at least one digit and one letter.
_CANDIDATE = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
    rf"[A-Za-z0-9+/_-]{{{LEAST_CHARS},}}+={{0,2}}"
)
_SPANS = "array<struct<start:long,rank:int,end:long,kind:string>>"
_TESTED = "array<struct<start:long,end:long,size:int,p:double>>"


@dataclass(frozen=True)
class Encoding:
    """An alphabet in order, and the sum of squared character shares that ordinary strings show in it."""

    pattern: str
    alphabet: str
    ordinary: float


_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Language letters repeat with probability 0.066; hexadecimal-looking dates and counters with about 0.12.
ENCODINGS = (
    Encoding(r"^[0-9a-f]+$", _DIGITS + "abcdef", 0.12),
    Encoding(r"^[0-9A-F]+$", _DIGITS + "ABCDEF", 0.12),
    Encoding(r"^[A-Z2-7]+=*$", _UPPER + "234567", 0.066),
    Encoding(r"^[0-9a-z]+$", _DIGITS + _LOWER, 0.066),
    Encoding(r"", _UPPER + _LOWER + _DIGITS + "+/-_=", 0.066),
)


def _normal(z: Column) -> Column:
    """Normal distribution function, by its logistic approximation (error below 0.0002)."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def evidence(value: Column) -> Column:
    """p-value of a string being ordinary text: small for random strings, 1 if another test finds a pattern."""
    out = None
    for e in reversed(ENCODINGS):
        p = _battery(value, e)
        out = p if out is None else F.when(value.rlike(e.pattern), p).otherwise(out)
    return out


def _battery(value: Column, encoding: Encoding) -> Column:
    k = len(encoding.alphabet)
    codes = F.transform(F.split(value, ""), lambda c: F.call_function("locate", c, F.lit(encoding.alphabet)))

    def tested(x: Column) -> Column:
        n = F.size(x).cast("double")
        squares = F.aggregate(
            F.array_distinct(x), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(x, lambda y: y == c)).cast("double"), F.lit(2.0))
        )
        chi = squares * k / n - n
        away = n * (k * encoding.ordinary - 1)
        uneven = (chi - (k - 1 + away)) / F.sqrt(2 * (k - 1 + 2 * away))
        pairs = F.arrays_zip(F.slice(x, 1, F.size(x) - 1).alias("a"), F.slice(x, 2, F.size(x) - 1).alias("b"))
        middle = (k + 1) / 2
        # Both statistics are close to normal for random strings.
        turns = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle)))
        runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
        serial = product / (F.sqrt(n - 1) * ((k * k - 1) / 12))
        return F.when((F.abs(runs) > 3) | (F.abs(serial) > 3), 1.0).otherwise(_normal(uneven))

    return let(codes, tested)


def known(text: Column) -> Column:
    """array<struct<start, rank, end, kind>> of the known forms in a text."""
    assigned = F.filter(matches(text, _ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], _ASSIGN, 2)) >= 6)
    found = []
    for rank, (kind, spans) in enumerate(zip(BASE_KINDS, (assigned, matches(text, _ACCESS), matches(text, _HEX)), strict=True)):
        found.append(_marked(spans, rank, kind))
    return F.flatten(F.array(*found))


def _marked(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(
        spans,
        lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")),
    ).cast(_SPANS)


def length_class(size: Column) -> Column:
    return sum((F.when(size >= least, 1).otherwise(0) for least in LENGTH_CLASSES[1:]), F.lit(0))


def find_secrets(documents: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """documents(doc_id, text) to (doc_id, found), one row for each row.

    found is array<struct<start, rank, end, kind>>; start and end count code points, end
    exclusive.  Kinds are those of BASE_KINDS, then `random` for strings that only the
    tests find.  A null or empty text has none.  Repeated rows count once each in the control of
    false reports.
    """

    def tested(m: Column) -> Column:
        size = F.length(m["value"])
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), size.alias("size"), evidence(m["value"]).alias("p"))

    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", known(text).alias("known"), F.transform(matches(text, _CANDIDATE), tested).cast(_TESTED).alias("tested")
    ).checkpoint()
    # The largest p-value under the rising line decides.  Values are rounded up to 200 steps a
    # decade, so ranks come from a table of bounded size.
    step = F.ceil(F.log10(F.greatest("p", F.lit(1e-12))) * 200)
    steps = (
        rows.select(F.inline("tested")).groupBy(length_class(F.col("size")).alias("class"), step.alias("step")).count().toPandas()
    )
    limits = []
    for k in range(len(LENGTH_CLASSES)):
        own = steps[steps["class"] == k].sort_values("step")
        good = own["step"][10 ** (own["step"] / 200) <= false_share * own["count"].cumsum() / max(own["count"].sum(), 1)]
        limits.append(float(10 ** (good.max() / 200)) if len(good) else 0.0)
    limit = F.array(*map(F.lit, limits))

    def new(t: Column) -> Column:
        return ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))

    random = F.filter("tested", lambda t: (t["p"] <= F.get(limit, length_class(t["size"]))) & new(t))
    return rows.select("doc_id", F.concat("known", _marked(random, len(BASE_KINDS), "random")).alias("found"))
