WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
dated AS (SELECT club, player_id, CASE WHEN regexp_full_match(joined, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(joined, '%b %d, %Y') AS DATE) END AS d FROM cleaned)
SELECT club, CAST(year(d) AS INTEGER) AS year, count(DISTINCT player_id) AS signings FROM dated WHERE d IS NOT NULL GROUP BY club, year(d)
