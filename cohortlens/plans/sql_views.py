"""The profile and the single-position report written as Spark SQL text.

For users who keep their logic in SQL: the inputs are passed to ``spark.sql``
as DataFrames (Spark names them as temporary views), the rate and the share
are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``, inlined into the
plan like any expression, no Python), and every value that varies — position
label, cutoff, at-bat floor — is a bound parameter, never spliced into the
text.  The cohort ranking then runs on the bucketed operator, as in
``plans.report``, so results are identical.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import career, profiles
from cohortlens.options import DEFAULT
from cohortlens.plans.report import load_profiles, profile_table
from cohortlens.sources.tables import read_inputs

FUNCTIONS = (
    """CREATE OR REPLACE TEMPORARY FUNCTION woba_rate(num_m BIGINT, den BIGINT) RETURNS DOUBLE
       RETURN CASE WHEN COALESCE(den, 0) = 0 THEN 0.0
         ELSE CAST(COALESCE(num_m, 0) AS DOUBLE) / CAST(den * 1000 AS DOUBLE) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION share_pct(part BIGINT, whole BIGINT) RETURNS DOUBLE
       RETURN CASE WHEN whole = 0 THEN 0.0 ELSE (CAST(part AS DOUBLE) / CAST(whole AS DOUBLE)) * 100.0 END""",
)

# Profiles under the default rules.  {batting}, {appearances}, {halloffame} and
# {woba_weights} are the input DataFrames; :cutoff and :position are bound.
PROFILE_SQL = """
WITH weights_milli AS (
  SELECT season AS year_id,
    CAST(w_bb * 1000 AS BIGINT) AS m_bb, CAST(w_hbp * 1000 AS BIGINT) AS m_hbp,
    CAST(w_1b * 1000 AS BIGINT) AS m_1b, CAST(w_2b * 1000 AS BIGINT) AS m_2b,
    CAST(w_3b * 1000 AS BIGINT) AS m_3b, CAST(w_hr * 1000 AS BIGINT) AS m_hr
  FROM {woba_weights}
),
career AS (
  SELECT b.player_id,
    COALESCE(SUM(m_bb * (b.bb - COALESCE(b.ibb, 0)) + m_hbp * COALESCE(b.hbp, 0)
      + m_1b * (b.h - b.doubles - b.triples - b.hr) + m_2b * b.doubles + m_3b * b.triples + m_hr * b.hr), 0) AS num_m,
    COALESCE(SUM(CAST(b.ab AS BIGINT) + b.bb - COALESCE(b.ibb, 0) + COALESCE(b.hbp, 0) + COALESCE(b.sf, 0)), 0) AS den,
    COALESCE(SUM(CAST(b.ab AS BIGINT)), 0) AS total_ab,
    MAX(b.year_id) AS last_year
  FROM {batting} b JOIN weights_milli w ON b.year_id = w.year_id
  GROUP BY b.player_id
),
totals AS (
  SELECT player_id,
    COALESCE(SUM(CAST(g_c AS BIGINT)), 0) AS c, COALESCE(SUM(CAST(g_p AS BIGINT)), 0) AS p,
    COALESCE(SUM(CAST(g_1b AS BIGINT)), 0) AS b1, COALESCE(SUM(CAST(g_2b AS BIGINT)), 0) AS b2,
    COALESCE(SUM(CAST(g_3b AS BIGINT)), 0) AS b3, COALESCE(SUM(CAST(g_ss AS BIGINT)), 0) AS ss,
    COALESCE(SUM(CAST(g_dh AS BIGINT)), 0) AS dh,
    COALESCE(SUM(CAST(g_lf AS BIGINT) + g_cf + g_rf), 0) AS outf
  FROM {appearances} GROUP BY player_id
),
positions AS (
  SELECT player_id,
    CASE greatest(c, p, b1, b2, b3, ss, dh, outf)
      WHEN c THEN 'C' WHEN p THEN 'P' WHEN b1 THEN '1B' WHEN b2 THEN '2B'
      WHEN b3 THEN '3B' WHEN ss THEN 'SS' WHEN dh THEN 'DH' ELSE 'OF' END AS most_played_position,
    greatest(c, p, b1, b2, b3, ss, dh, outf) AS games
  FROM totals
),
flags AS (
  SELECT player_id, bool_or(COALESCE(inducted = 'Y', false)) AS inducted FROM {halloffame} GROUP BY player_id
)
SELECT c.player_id, p.most_played_position, p.games, CAST(c.last_year AS INT) AS last_year,
  woba_rate(c.num_m, c.den) AS woba, c.total_ab,
  COALESCE(f.inducted, false) AS inducted, COALESCE(f.inducted, false) AS member
FROM career c
JOIN positions p ON c.player_id = p.player_id
LEFT JOIN flags f ON c.player_id = f.player_id
WHERE p.most_played_position = :position AND c.last_year < :cutoff
"""


def register_functions(spark: SparkSession) -> None:
    """Create the session's SQL functions ``woba_rate`` and ``share_pct``."""
    for statement in FUNCTIONS:
        spark.sql(statement)


def position_profiles_sql(spark: SparkSession, input_dir: str, position: str, cutoff: int) -> DataFrame:
    """Profiles of one position retired before ``cutoff``, from the SQL text."""
    register_functions(spark)
    b, a, h, w = read_inputs(spark, input_dir, "batting", "appearances", "halloffame", "woba_weights")
    return spark.sql(
        PROFILE_SQL,
        args={"position": position, "cutoff": cutoff},
        batting=b, appearances=a, halloffame=h, woba_weights=w,
    )


def position_report_sql(
    spark: SparkSession,
    input_dir: str,
    position: str = "DH",
    cutoff: int = 2017,
    min_ab: int = 4000,
    q: float = 0.25,
) -> DataFrame:
    """``position_report`` with the profile in SQL text and every parameter bound."""
    opts = DEFAULT.with_(positions=(position,), cutoff=cutoff, min_ab=min_ab, quantile=q)
    prof = position_profiles_sql(spark, input_dir, position, cutoff)
    rep = profiles.report(prof, opts)
    return rep.select("player_id", "most_played_position", "woba", F.expr("share_pct(beaten, n)").alias("percentage"))


INPUT_TABLES = ("batting", "appearances", "halloffame", "woba_weights")

# How often each position is inducted among established players, and how well they hit.
INDUCTIONS_BY_POSITION = """
WITH careers AS (
  SELECT player_id, SUM(num_m) AS num_m, SUM(den) AS den FROM rate_terms GROUP BY player_id
),
positions AS (
  SELECT most_played_position, COUNT(*) AS players, COUNT_IF(inducted = 'Y') AS inducted,
    SUM(num_m) AS num_m, SUM(den) AS den
  FROM player_profile_table JOIN careers USING (player_id)
  WHERE last_year < :cutoff AND total_ab > :floor
  GROUP BY most_played_position
)
SELECT most_played_position, players, inducted, share_pct(inducted, players) AS percentage, woba_rate(num_m, den) AS woba
FROM positions
"""


#: A function of the user's: the Python function and the SQL type it returns.
OwnFunctions = dict[str, tuple[Callable, str]]


def register_own(spark: SparkSession, functions: OwnFunctions) -> None:
    """Make Python functions callable in the session's SQL by name, on columns and over aggregates.

    A function gets one value for each argument, NULL as None, and returns a value of its
    type or None.  An error in it ends the query.  Values travel in Arrow batches.
    """
    for name, (function, returns) in functions.items():
        spark.udf.register(name, F.udf(function, returns, useArrow=True))


def ask(spark: SparkSession, input_dir: str, question: str, functions: OwnFunctions | None = None, **values) -> DataFrame:
    """The answer to an SQL question over the tables in ``input_dir``.

    The text can read ``batting``, ``appearances``, ``halloffame``, ``woba_weights``,
    the profiles as ``player_profile_table``, and ``rate_terms``: batting rows of
    weighted seasons with their numerator in thousandths (``num_m``) and
    denominator (``den``).  It can call ``woba_rate(num_m, den)`` and
    ``share_pct(part, whole)``, also on sums, and the user's own ``functions``
    (see ``register_own``).  ``values`` are bound to the
    parameters ``:name``; they are never part of the text.  The names are
    temporary views of the session and follow the last question's folder.
    """
    register_functions(spark)
    register_own(spark, functions or {})
    tables = dict(zip(INPUT_TABLES, read_inputs(spark, input_dir, *INPUT_TABLES), strict=True))
    tables["rate_terms"] = career.weighted_rows(tables["batting"], tables["woba_weights"])
    tables["player_profile_table"] = profile_table(load_profiles(spark, input_dir))
    for name, rows in tables.items():
        rows.createOrReplaceTempView(name)
    return spark.sql(question, args=values)


def inductions_by_position(spark: SparkSession, input_dir: str, cutoff: int = 2017, floor: int = 4000) -> DataFrame:
    """Per position: established players, how many were inducted, and their pooled rate."""
    return ask(spark, input_dir, INDUCTIONS_BY_POSITION, cutoff=cutoff, floor=floor)


def decade(year: int | None) -> str | None:
    """The decade of a year, as '1990s'."""
    return None if year is None else f"{year // 10 * 10}s"


def expected_runs(h: int | None, bb: int | None, tb: int | None, ab: int | None) -> float | None:
    """Runs that a team's hits, walks and total bases usually bring."""
    if None in (h, bb, tb, ab) or ab + bb == 0:
        return None
    return (h + bb) * tb / (ab + bb)


# Does the formula for expected runs fit every era?
RUNS_BY_DECADE = """
SELECT decade(year_id) AS decade, lg_id, SUM(r) AS runs,
  expected_runs(SUM(h), SUM(bb), SUM(h) + SUM(doubles) + 2 * SUM(triples) + 3 * SUM(hr), SUM(ab)) AS expected
FROM batting
GROUP BY decade(year_id), lg_id
"""


def runs_by_decade(spark: SparkSession, input_dir: str) -> DataFrame:
    """Runs of each decade and league beside those expected, by functions of the user's own."""
    return ask(spark, input_dir, RUNS_BY_DECADE, {"decade": (decade, "string"), "expected_runs": (expected_runs, "double")})
