"""Routing raw text lines into batting and appearance records.

Each line is classified once with native string functions (trim, split with
empty fields kept, field count, digit patterns), so routing is a narrow
projection: no shuffle, and the three outputs are filters of one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.parsing import int_or_null

BATTING_FIELDS = ("player_id", "year_id", "ab", "h", "doubles", "triples", "hr")
APPEARANCE_FIELDS = (
    "player_id", "year_id", "g_all", "g_batting", "g_defense", "g_p", "g_c", "g_1b",
    "g_2b", "g_3b", "g_ss", "g_lf", "g_cf", "g_rf", "g_of", "g_dh",
)
BATTING_WIDTH = 7
APPEARANCE_WIDTH = 22


# A line of each kind, matched whole by one linear regex: the player field,
# then numeric fields that are empty or an optionally signed run of digits,
# then (for appearances) six fields that are not read.
_NUM = r"(,([+-]?[0-9]+)?)"
BATTING_LINE = rf"^[^,]*{_NUM}{{{BATTING_WIDTH - 1}}}\z"
APPEARANCE_LINE = rf"^[^,]*{_NUM}{{{len(APPEARANCE_FIELDS) - 1}}}(,[^,]*){{{APPEARANCE_WIDTH - len(APPEARANCE_FIELDS)}}}\z"
LINE_PADDING_CHARS = " \t\r\n"


def classify(raw_lines: DataFrame) -> DataFrame:
    """Add ``__line`` (trimmed) and ``kind``: 'batting', 'appearance', or the reject
    reason ('blank', 'header', 'field_count', 'bad_value'), the first that applies.

    Each line is trimmed once, its commas counted once and, when the count
    fits a kind, matched once against that kind's pattern; no per-field work
    happens for rejected lines, however long.
    """
    t = F.btrim(F.col("line"), F.lit(LINE_PADDING_CHARS))
    with_line = raw_lines.withColumn("__line", t)
    line = F.col("__line")

    def fits(pattern: str, names) -> Column:
        # Only a line with ten digits in a row can hold a number beyond the int range.
        values = F.slice(F.split(line, ",", len(names) + 1), 2, len(names) - 1)
        beyond = F.exists(values, lambda v: (v != "") & v.try_cast("int").isNull())
        return line.rlike(pattern) & ~(line.rlike("[0-9]{10}") & beyond)

    commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    kind = (
        F.when(line == "", F.lit("blank"))
        .when(line.startswith("playerID"), F.lit("header"))
        .when(commas == BATTING_WIDTH - 1,
              F.when(fits(BATTING_LINE, BATTING_FIELDS), F.lit("batting")).otherwise(F.lit("bad_value")))
        .when(commas == APPEARANCE_WIDTH - 1,
              F.when(fits(APPEARANCE_LINE, APPEARANCE_FIELDS), F.lit("appearance")).otherwise(F.lit("bad_value")))
        .otherwise(F.lit("field_count"))
    )
    return with_line.withColumn("kind", kind)


def _records(classified: DataFrame, kind: str, names) -> DataFrame:
    # Split only as far as the fields read; the rest stays in one last element.
    f = F.split(F.col("__line"), ",", len(names) + 1)
    cols = [F.get(f, 0).alias("player_id")] + [
        int_or_null(F.get(f, i)).alias(name) for i, name in enumerate(names) if i > 0
    ]
    return classified.where(F.col("kind") == kind).select("file_name", "line_no", *cols)


def batting_records(classified: DataFrame) -> DataFrame:
    """Accepted 7-field lines as typed batting records (empty numeric field is NULL)."""
    return _records(classified, "batting", BATTING_FIELDS)


def appearance_records(classified: DataFrame) -> DataFrame:
    """Accepted 22-field lines, first sixteen fields typed."""
    return _records(classified, "appearance", APPEARANCE_FIELDS)


def all_records(classified: DataFrame) -> DataFrame:
    """Accepted lines of both kinds in one pass: ``player_id, year_id, is_batting`` and
    the fields of either kind, NULL on records of the other."""
    f = F.split(F.col("__line"), ",", len(APPEARANCE_FIELDS) + 1)
    is_batting = F.col("kind") == "batting"
    own = [(is_batting, i, c) for i, c in enumerate(BATTING_FIELDS)] + [(~is_batting, i, c) for i, c in enumerate(APPEARANCE_FIELDS)]
    return classified.where(F.col("kind").isin("batting", "appearance")).select(
        F.get(f, 0).alias("player_id"),
        int_or_null(F.get(f, 1)).alias("year_id"),
        is_batting.alias("is_batting"),
        *[F.when(kind, int_or_null(F.get(f, i))).alias(name) for kind, i, name in own if i > 1],
    )


def rejects(classified: DataFrame) -> DataFrame:
    """``file_name, line_no, reason`` of every line that is neither kind of record."""
    return classified.where(~F.col("kind").isin("batting", "appearance")).select(
        "file_name", "line_no", F.col("kind").alias("reason")
    )


def per_file_counts(classified: DataFrame) -> DataFrame:
    """``file_name, batting, appearances, rejected`` line counts."""
    k = F.col("kind")
    return classified.groupBy("file_name").agg(
        F.count_if(k == "batting").alias("batting"),
        F.count_if(k == "appearance").alias("appearances"),
        F.count_if(~k.isin("batting", "appearance")).alias("rejected"),
    )
