WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL)
SELECT club, count(*) AS rows, count(DISTINCT player_id) AS players, avg(age) AS mean_age, avg(overall) AS mean_overall,
       CASE WHEN count(preferred_foot) > 0 THEN count(*) FILTER (WHERE preferred_foot = 'Left') / count(preferred_foot) END AS left_share,
       count(DISTINCT CASE WHEN position = 'GK' THEN player_id END) AS goalkeepers
FROM cleaned GROUP BY club
