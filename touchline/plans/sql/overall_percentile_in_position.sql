WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL)
SELECT player_id, position, overall,
  CASE WHEN count(*) OVER (PARTITION BY position) > 1
       THEN CAST((rank() OVER (PARTITION BY position ORDER BY overall) - 1) AS DOUBLE) / (count(*) OVER (PARTITION BY position) - 1)
       ELSE 0.0 END AS percentile
FROM cleaned
