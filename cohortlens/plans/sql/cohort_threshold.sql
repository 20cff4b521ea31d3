-- Nearest-rank 25th percentile of cohort rates per position.
WITH {profile}
SELECT pos AS most_played_position, CAST(n AS BIGINT) AS n, k, threshold FROM thresholds
