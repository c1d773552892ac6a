WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL)
SELECT club, CAST(floor(age / 5) * 5 AS INTEGER) AS age_band, count(DISTINCT player_id) AS players,
       CAST(avg(((CASE WHEN regexp_full_match(trim(regexp_replace(value, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(value, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) * (CASE WHEN trim(value) LIKE '%K' THEN 1000 WHEN trim(value) LIKE '%M' THEN 1000000 ELSE 1 END))) AS DOUBLE) AS mean_value_euros
FROM cleaned WHERE age IS NOT NULL GROUP BY club, CAST(floor(age / 5) * 5 AS INTEGER)
