"""Typed loaders for the input tables.

Every table is read by column name and cast to a fixed type, so files whose
column order or physical types drift still bind the same way.  Casting a
column to its own type is removed by the optimizer, so filters and the column
selection still reach the Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATTING_COUNTS = (
    "g", "ab", "r", "h", "doubles", "triples", "hr", "rbi", "sb", "cs",
    "bb", "so", "ibb", "hbp", "sh", "sf", "gidp",
)
BATTING = (
    ("player_id", "string"), ("year_id", "int"), ("stint", "int"),
    ("team_id", "string"), ("lg_id", "string"),
) + tuple((c, "int") for c in BATTING_COUNTS)

APPEARANCE_COUNTS = (
    "g_all", "gs", "g_batting", "g_defense", "g_p", "g_c", "g_1b", "g_2b",
    "g_3b", "g_ss", "g_lf", "g_cf", "g_rf", "g_of", "g_dh", "g_ph", "g_pr",
)
APPEARANCES = (
    ("year_id", "int"), ("team_id", "string"), ("lg_id", "string"),
    ("player_id", "string"),
) + tuple((c, "int") for c in APPEARANCE_COUNTS)

HALLOFFAME = (
    ("player_id", "string"), ("year_id", "int"), ("voted_by", "string"),
    ("ballots", "int"), ("needed", "int"), ("votes", "int"),
    ("inducted", "string"), ("category", "string"), ("needed_note", "string"),
)

WOBA_WEIGHTS = (
    ("season", "int"), ("woba", "double"), ("woba_scale", "double"),
    ("w_bb", "decimal(6,3)"), ("w_hbp", "decimal(6,3)"), ("w_1b", "decimal(6,3)"),
    ("w_2b", "decimal(6,3)"), ("w_3b", "decimal(6,3)"), ("w_hr", "decimal(6,3)"),
    ("run_sb", "double"), ("run_cs", "double"), ("r_pa", "double"),
    ("r_w", "double"), ("c_fip", "double"),
)

RAW_LINES = (("file_name", "string"), ("line_no", "bigint"), ("line", "string"))

BATTING_DOCS = (("doc_id", "string"),) + tuple((c, "string") for c, _ in BATTING)
APPEARANCE_DOCS = (("doc_id", "string"),) + tuple((c, "string") for c, _ in APPEARANCES)

BATTING_UPDATES = BATTING + (("change", "string"), ("loaded_at", "timestamp"))

TABLES = {
    "batting": BATTING,
    "appearances": APPEARANCES,
    "halloffame": HALLOFFAME,
    "woba_weights": WOBA_WEIGHTS,
    "raw_lines": RAW_LINES,
    "batting_docs": BATTING_DOCS,
    "appearance_docs": APPEARANCE_DOCS,
    "batting_updates": BATTING_UPDATES,
}


def ddl(columns) -> str:
    """``name type, ...`` schema text for a column list."""
    return ", ".join(f"{c} {t}" for c, t in columns)


def typed(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` by name, cast to their types, in canonical order."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns])


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``input_dir`` with its fixed canonical types.

    The schema is given to the reader, which binds Parquet columns by name and
    skips the footer-inference pass over the files.
    """
    return spark.read.schema(ddl(TABLES[name])).parquet(table_path(input_dir, name))


def read_inputs(spark: SparkSession, input_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, input_dir, n) for n in names)
