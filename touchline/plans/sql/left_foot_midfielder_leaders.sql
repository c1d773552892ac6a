WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
counts AS (SELECT club, count(DISTINCT player_id) AS player_count FROM cleaned WHERE preferred_foot = 'Left' AND age < 30 AND position LIKE '%M%' GROUP BY club)
SELECT club, player_count FROM counts WHERE player_count = (SELECT max(player_count) FROM counts)
