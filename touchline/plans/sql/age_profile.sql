WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL)
SELECT age, count(DISTINCT player_id) AS players, avg(overall) AS mean_overall, CAST(avg(((CASE WHEN regexp_full_match(trim(regexp_replace(wage, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(wage, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) * (CASE WHEN trim(wage) LIKE '%K' THEN 1000 WHEN trim(wage) LIKE '%M' THEN 1000000 ELSE 1 END))) AS DOUBLE) AS mean_wage
FROM cleaned WHERE age IS NOT NULL GROUP BY age
