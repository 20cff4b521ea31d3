-- Runs and expected runs by decade and league.
WITH s AS (
  SELECT CAST(year_id // 10 * 10 AS VARCHAR) || 's' AS decade, lg_id, SUM(r) AS runs, SUM(h) AS h, SUM(bb) AS bb,
    SUM(h) + SUM(doubles) + 2 * SUM(triples) + 3 * SUM(hr) AS tb, SUM(ab) AS ab
  FROM batting GROUP BY ALL
)
SELECT decade, lg_id, CAST(runs AS BIGINT) AS runs,
  CASE WHEN ab + bb <> 0 THEN CAST((h + bb) * tb AS DOUBLE) / CAST(ab + bb AS DOUBLE) END AS expected
FROM s
