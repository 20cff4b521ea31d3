-- Career games per player and fielding column, long form.
WITH s AS (
  SELECT player_id,
    CAST(COALESCE(SUM(g_p), 0) AS BIGINT) AS "P", CAST(COALESCE(SUM(g_c), 0) AS BIGINT) AS "C",
    CAST(COALESCE(SUM(g_1b), 0) AS BIGINT) AS "1B", CAST(COALESCE(SUM(g_2b), 0) AS BIGINT) AS "2B",
    CAST(COALESCE(SUM(g_3b), 0) AS BIGINT) AS "3B", CAST(COALESCE(SUM(g_ss), 0) AS BIGINT) AS "SS",
    CAST(COALESCE(SUM(g_lf), 0) AS BIGINT) AS "LF", CAST(COALESCE(SUM(g_cf), 0) AS BIGINT) AS "CF",
    CAST(COALESCE(SUM(g_rf), 0) AS BIGINT) AS "RF", CAST(COALESCE(SUM(g_of), 0) AS BIGINT) AS "OF",
    CAST(COALESCE(SUM(g_dh), 0) AS BIGINT) AS "DH"
  FROM appearances GROUP BY player_id
)
SELECT player_id, position, games FROM s
UNPIVOT (games FOR position IN ("P", "C", "1B", "2B", "3B", "SS", "LF", "CF", "RF", "OF", "DH"))
