-- One rate per player and weighted season, stints merged.
WITH {profile},
s AS (
  SELECT player_id, year_id, CAST(COALESCE(SUM(num_m), 0) AS BIGINT) AS num_m, CAST(COALESCE(SUM(den), 0) AS BIGINT) AS den
  FROM terms GROUP BY player_id, year_id
)
SELECT player_id, year_id,
  CASE WHEN den = 0 THEN 0.0 ELSE CAST(num_m AS DOUBLE) / CAST(den * 1000 AS DOUBLE) END AS woba, den
FROM s
