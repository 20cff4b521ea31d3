"""Personal data in texts: patterns propose, checksums confirm, context words adjust.

Everything is a column expression, so the search runs inside Spark's own operators.
Each kind has a pattern, a test that a match must pass, and a score.  Words near a
match that name the kind raise its score; kinds that are weak alone (account and
identity numbers) count only with such a word nearby.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.llm.spans import let, matches

LEAST_SCORE = 0.5
CONTEXT_CHARS = 48
CONTEXT_GAIN = 0.35


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column) -> Column:
    return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))


def _iban(value: Column) -> Column:
    """ISO 7064: country and check digits moved to the end, letters as 10 to 35, remainder 1 by 97."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")

    def fold(rest: Column, c: Column) -> Column:
        number = F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.length(plain).between(15, 34) & (F.aggregate(turned, F.lit(0), fold) == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; `hint` is text that every match holds, to skip other texts."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    hint: str = ""


# A match of these begins where the run of its first class begins, or where the last match ended.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True),
        0.9,
        r"mail|contact|kontakt|correo",
        "@",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
        lambda v: v.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
        0.6,
        r"\bip\b|address|server|host|login",
        ".",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card, 0.8, r"card|visa|credit|karte|carte|tarjeta"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: F.length(_digits(v)).between(10, 15),
        0.7,
        r"phone|call|tel|mobile|fax",
        "+",
    ),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b", _iban, 0.9, r"iban|bank|account|konto"),
    Kind(
        "account",
        r"(?<![0-9.+-])[0-9]{3}-?[0-9]{2}-?[0-9]{4,5}(?![0-9.-])",
        lambda v: ~v.rlike("^(000|666|9)"),
        0.3,
        r"ssn|social security|passport|account|tax id|steuer",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def find(text: Column) -> Column:
    """array<struct<start, rank, end, kind, score>> of a text's personal data; null text has none.

    start and end count code points, end exclusive; rank is the kind's place in KINDS.
    Spans of different kinds may overlap; equal texts give equal spans.
    """
    return F.flatten(F.array(*[_found(text, rank, kind) for rank, kind in enumerate(KINDS)]))


def _found(text: Column, rank: int, kind: Kind) -> Column:
    def scored(m: Column) -> Column:
        near = F.substr(text, F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)).cast("int") + 1, F.lit(2 * CONTEXT_CHARS))
        gain = F.when(F.lower(near).rlike(kind.context), CONTEXT_GAIN).otherwise(0.0)
        return F.struct(
            m["start"].alias("start"),
            F.lit(rank).alias("rank"),
            m["end"].alias("end"),
            F.lit(kind.name).alias("kind"),
            F.least(F.lit(1.0), gain + kind.score).alias("score"),
        )

    found = F.filter(matches(text, kind.pattern), lambda m: kind.valid(m["value"]))
    kept = F.filter(F.transform(found, scored), lambda s: s["score"] >= LEAST_SCORE)
    none = F.array().cast("array<struct<start:long,rank:int,end:long,kind:string,score:double>>")
    return F.when(text.contains(kind.hint), kept).otherwise(none)


def redact(text: Column) -> Column:
    """The text with each span that `find` reports replaced by its kind in brackets; null stays null.

    Overlapping spans share the brackets of the first.
    """

    def rebuilt(spans: Column) -> Column:
        # Each span in turn appends the text since the last one, then its mark.
        start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).cast("long").alias("at"))

        def step(done: Column, s: Column) -> Column:
            gap = F.substr(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
            mark = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
            return F.struct(
                F.when(s["start"] >= done["at"], F.concat(done["parts"], F.array(gap, mark))).otherwise(done["parts"]).alias("parts"),
                F.greatest(done["at"], s["end"]).alias("at"),
            )

        return F.aggregate(
            F.array_sort(spans), start, step, lambda d: F.concat(F.array_join(d["parts"], ""), F.substr(text, (d["at"] + 1).cast("int")))
        )

    return let(find(text), lambda s: F.when(F.size(s) == 0, text).otherwise(rebuilt(s)))
