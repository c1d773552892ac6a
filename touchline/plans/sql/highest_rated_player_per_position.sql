WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL)
SELECT position, player_id, overall FROM (
  SELECT *, row_number() OVER (PARTITION BY position ORDER BY overall DESC, player_id ASC) AS rn FROM cleaned)
WHERE rn = 1
