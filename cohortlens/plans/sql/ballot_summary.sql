-- Per person on the ballot: appearances, span, best share, inducted.
SELECT player_id, CAST(COUNT(*) AS BIGINT) AS ballots, MIN(year_id) AS first_year, MAX(year_id) AS last_year,
  MAX(CASE WHEN votes IS NOT NULL AND ballots > 0 THEN CAST(votes AS DOUBLE) / CAST(ballots AS DOUBLE) END) AS best_share,
  COALESCE(bool_or(inducted = 'Y'), false) AS inducted
FROM halloffame GROUP BY player_id
