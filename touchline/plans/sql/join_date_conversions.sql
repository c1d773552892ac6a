SELECT joined AS joined_text, CASE WHEN regexp_full_match(joined, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(joined, '%b %d, %Y') AS DATE) END AS joined_date, count(*) AS rows
FROM players WHERE joined IS NOT NULL GROUP BY joined
