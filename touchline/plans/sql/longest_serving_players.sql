WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
dated AS (SELECT club, player_id, CASE WHEN regexp_full_match(joined, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(joined, '%b %d, %Y') AS DATE) END AS joined_date FROM cleaned)
SELECT club, player_id, joined_date FROM (
  SELECT *, row_number() OVER (PARTITION BY club ORDER BY joined_date ASC, player_id ASC) AS rn FROM dated WHERE joined_date IS NOT NULL)
WHERE rn = 1
