WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
totals AS (SELECT nationality, count(DISTINCT player_id) AS players, avg(overall) AS mean_overall
           FROM cleaned WHERE nationality IS NOT NULL GROUP BY nationality)
SELECT nationality, players, mean_overall, CAST(CASE WHEN players IS NULL THEN 1 + count(players) OVER () ELSE rank() OVER (ORDER BY players DESC NULLS LAST) END AS INTEGER) AS players_rank, CAST(CASE WHEN mean_overall IS NULL THEN 1 + count(mean_overall) OVER () ELSE rank() OVER (ORDER BY mean_overall DESC NULLS LAST) END AS INTEGER) AS overall_rank FROM totals
