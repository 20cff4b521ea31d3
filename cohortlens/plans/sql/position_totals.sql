-- Career games at the eight position groups, for both outfield settings.
WITH s AS (
  SELECT player_id,
    CAST(COALESCE(SUM(g_c), 0) AS BIGINT) AS g_c, CAST(COALESCE(SUM(g_p), 0) AS BIGINT) AS g_p,
    CAST(COALESCE(SUM(g_1b), 0) AS BIGINT) AS g_1b, CAST(COALESCE(SUM(g_2b), 0) AS BIGINT) AS g_2b,
    CAST(COALESCE(SUM(g_3b), 0) AS BIGINT) AS g_3b, CAST(COALESCE(SUM(g_ss), 0) AS BIGINT) AS g_ss,
    CAST(COALESCE(SUM(g_lf + g_cf + g_rf), 0) AS BIGINT) AS of_parts,
    CAST(COALESCE(SUM(g_of), 0) AS BIGINT) AS of_total,
    CAST(COALESCE(SUM(g_dh), 0) AS BIGINT) AS g_dh
  FROM appearances GROUP BY player_id
)
SELECT 'parts' AS outfield, player_id, g_c, g_p, g_1b, g_2b, g_3b, g_ss, of_parts AS g_of, g_dh FROM s
UNION ALL
SELECT 'total' AS outfield, player_id, g_c, g_p, g_1b, g_2b, g_3b, g_ss, of_total AS g_of, g_dh FROM s
