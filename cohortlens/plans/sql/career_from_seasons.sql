-- Denominator-weighted mean of season rates; a zero-denominator season adds nothing.
WITH {profile},
s AS (
  SELECT player_id, year_id, CAST(COALESCE(SUM(num_m), 0) AS BIGINT) AS num_m, CAST(COALESCE(SUM(den), 0) AS BIGINT) AS den
  FROM terms GROUP BY player_id, year_id
),
c AS (
  SELECT player_id, CAST(SUM(CASE WHEN den <> 0 THEN num_m ELSE 0 END) AS BIGINT) AS num_m, CAST(SUM(den) AS BIGINT) AS den
  FROM s GROUP BY player_id
)
SELECT player_id, CASE WHEN den = 0 THEN 0.0 ELSE CAST(num_m AS DOUBLE) / CAST(den * 1000 AS DOUBLE) END AS woba FROM c
