-- The report as text lines: id,position,woba (6 decimals),percentage (2 decimals), half away from zero.
WITH {profile},
r AS (SELECT player_id, pos, woba, (CAST(beaten AS DOUBLE) / CAST(n AS DOUBLE)) * 100.0 AS pct FROM beaten)
SELECT player_id || ',' || pos || ',' || (CASE WHEN (woba) < 0 THEN '-' ELSE '' END || CAST(CAST(CAST(substr(printf('%.60f', abs(woba)), 1, strpos(printf('%.60f', abs(woba)), '.') + 6) AS DECIMAL(18,6)) + CASE WHEN substr(printf('%.60f', abs(woba)), strpos(printf('%.60f', abs(woba)), '.') + 6 + 1, 1) >= '5' THEN 0.000001 ELSE 0 END AS DECIMAL(18,6)) AS VARCHAR)) || ',' || (CASE WHEN (pct) < 0 THEN '-' ELSE '' END || CAST(CAST(CAST(substr(printf('%.60f', abs(pct)), 1, strpos(printf('%.60f', abs(pct)), '.') + 2) AS DECIMAL(18,2)) + CASE WHEN substr(printf('%.60f', abs(pct)), strpos(printf('%.60f', abs(pct)), '.') + 2 + 1, 1) >= '5' THEN 0.01 ELSE 0 END AS DECIMAL(18,2)) AS VARCHAR)) AS line FROM r
