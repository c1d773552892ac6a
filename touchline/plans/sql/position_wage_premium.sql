WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
w AS (SELECT position, overall, CAST(((CASE WHEN regexp_full_match(trim(regexp_replace(wage, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(wage, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) * (CASE WHEN trim(wage) LIKE '%K' THEN 1000 WHEN trim(wage) LIKE '%M' THEN 1000000 ELSE 1 END)) AS DOUBLE) AS wage FROM cleaned),
w2 AS (SELECT * FROM w WHERE wage IS NOT NULL),
r AS (SELECT overall, avg(wage) AS m FROM w2 GROUP BY overall)
SELECT w2.position, count(*) AS rows, avg(w2.wage) AS mean_wage, avg(w2.wage / r.m) AS wage_premium
FROM w2 JOIN r ON w2.overall = r.overall WHERE r.m > 0 GROUP BY w2.position
