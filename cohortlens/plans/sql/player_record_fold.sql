-- How unbroken each career was: consecutive years share year - rank.
WITH {routing},
b AS (SELECT DISTINCT player_id, year_id FROM bat WHERE year_id IS NOT NULL),
a AS (SELECT DISTINCT player_id, year_id FROM app WHERE year_id IS NOT NULL),
runs AS (
  SELECT player_id, COUNT(*) AS years
  FROM (SELECT player_id, year_id - ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY year_id) AS run FROM b)
  GROUP BY player_id, run
),
f AS (SELECT player_id, COUNT(*) FILTER (year_id NOT IN (SELECT year_id FROM b WHERE b.player_id = a.player_id)) AS fielding_only FROM a GROUP BY player_id)
SELECT r.player_id, CAST(SUM(years) AS BIGINT) AS seasons, MAX(years) AS longest_run, ANY_VALUE(f.fielding_only) AS fielding_only
FROM runs r JOIN f ON r.player_id = f.player_id GROUP BY r.player_id
