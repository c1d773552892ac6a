WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
vals AS (SELECT club, player_id, max(((CASE WHEN regexp_full_match(trim(regexp_replace(value, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(value, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) * (CASE WHEN trim(value) LIKE '%K' THEN 1000 WHEN trim(value) LIKE '%M' THEN 1000000 ELSE 1 END))) AS v FROM cleaned GROUP BY club, player_id HAVING max(((CASE WHEN regexp_full_match(trim(regexp_replace(value, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(value, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) * (CASE WHEN trim(value) LIKE '%K' THEN 1000 WHEN trim(value) LIKE '%M' THEN 1000000 ELSE 1 END))) IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY club ORDER BY v DESC, player_id ASC) AS rn FROM vals)
SELECT club, count(*) AS valued_players, CAST(sum(v) AS DOUBLE) AS squad_value_euros,
       CAST(sum(v) FILTER (WHERE rn <= 3) AS DOUBLE) AS top_value_euros,
       CASE WHEN sum(v) > 0 THEN CAST(sum(v) FILTER (WHERE rn <= 3) AS DOUBLE) / CAST(sum(v) AS DOUBLE) END AS top_share
FROM ranked GROUP BY club
