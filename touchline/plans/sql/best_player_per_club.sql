WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL)
SELECT club, player_id, name, overall FROM (
  SELECT *, row_number() OVER (PARTITION BY club ORDER BY overall DESC, player_id ASC, name ASC) AS rn FROM cleaned)
WHERE rn = 1
