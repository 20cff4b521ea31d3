-- Career rate as a ratio of sums, total at-bats and last weighted season.
WITH {profile}
SELECT player_id,
  CASE WHEN den = 0 THEN 0.0 ELSE CAST(num_m AS DOUBLE) / CAST(den * 1000 AS DOUBLE) END AS woba,
  total_ab, last_year
FROM career
