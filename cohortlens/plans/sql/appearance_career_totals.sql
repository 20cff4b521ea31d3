-- Every appearance count summed per player, with the last season.
SELECT player_id, MAX(year_id) AS last_year,
  CAST(COALESCE(SUM(g_all), 0) AS BIGINT) AS g_all, CAST(COALESCE(SUM(gs), 0) AS BIGINT) AS gs,
  CAST(COALESCE(SUM(g_batting), 0) AS BIGINT) AS g_batting, CAST(COALESCE(SUM(g_defense), 0) AS BIGINT) AS g_defense,
  CAST(COALESCE(SUM(g_p), 0) AS BIGINT) AS g_p, CAST(COALESCE(SUM(g_c), 0) AS BIGINT) AS g_c,
  CAST(COALESCE(SUM(g_1b), 0) AS BIGINT) AS g_1b, CAST(COALESCE(SUM(g_2b), 0) AS BIGINT) AS g_2b,
  CAST(COALESCE(SUM(g_3b), 0) AS BIGINT) AS g_3b, CAST(COALESCE(SUM(g_ss), 0) AS BIGINT) AS g_ss,
  CAST(COALESCE(SUM(g_lf), 0) AS BIGINT) AS g_lf, CAST(COALESCE(SUM(g_cf), 0) AS BIGINT) AS g_cf,
  CAST(COALESCE(SUM(g_rf), 0) AS BIGINT) AS g_rf, CAST(COALESCE(SUM(g_of), 0) AS BIGINT) AS g_of,
  CAST(COALESCE(SUM(g_dh), 0) AS BIGINT) AS g_dh, CAST(COALESCE(SUM(g_ph), 0) AS BIGINT) AS g_ph,
  CAST(COALESCE(SUM(g_pr), 0) AS BIGINT) AS g_pr
FROM appearances GROUP BY player_id
