-- Every value of the document collections that is not a whole number of 32 bits.
WITH fields AS (
  SELECT 'batting_docs' AS collection, doc_id, field, value
  FROM (UNPIVOT (SELECT * EXCLUDE (player_id, team_id, lg_id) FROM batting_docs) ON COLUMNS(* EXCLUDE (doc_id)) INTO NAME field VALUE value)
  UNION ALL
  SELECT 'appearance_docs', doc_id, field, value
  FROM (UNPIVOT (SELECT * EXCLUDE (player_id, team_id, lg_id) FROM appearance_docs) ON COLUMNS(* EXCLUDE (doc_id)) INTO NAME field VALUE value)
),
trimmed AS (SELECT *, trim(value, ' ') AS t FROM fields),
checked AS (
  SELECT collection, doc_id, field, value,
    CASE WHEN t = '' THEN CASE WHEN field IN ('year_id', 'stint') THEN 'not_a_number' END
      WHEN NOT regexp_full_match(t, '[+-]?[0-9]+(\.0)?') THEN 'not_a_number'
      WHEN TRY_CAST(regexp_replace(t, '\.0$', '') AS INTEGER) IS NULL THEN 'out_of_range' END AS reason
  FROM trimmed
)
SELECT * FROM checked WHERE reason IS NOT NULL
