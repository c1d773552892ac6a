WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
per_nation AS (SELECT club, nationality, count(DISTINCT player_id) AS n FROM cleaned WHERE nationality IS NOT NULL GROUP BY club, nationality),
top AS (SELECT club, nationality, n FROM (
  SELECT *, row_number() OVER (PARTITION BY club ORDER BY n DESC, nationality ASC) AS rn FROM per_nation) WHERE rn = 1),
counts AS (SELECT club, count(*) AS nationalities FROM per_nation GROUP BY club),
clubs AS (SELECT DISTINCT club FROM cleaned)
SELECT c.club, coalesce(k.nationalities, 0) AS nationalities, t.nationality AS top_nationality, t.n AS top_players
FROM clubs c LEFT JOIN counts k ON c.club = k.club LEFT JOIN top t ON c.club = t.club
