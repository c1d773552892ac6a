WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
totals AS (SELECT club, count(DISTINCT player_id) AS head_count, sum(((CASE WHEN regexp_full_match(trim(regexp_replace(value, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(value, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) * (CASE WHEN trim(value) LIKE '%K' THEN 1000 WHEN trim(value) LIKE '%M' THEN 1000000 ELSE 1 END))) AS v, sum(((CASE WHEN regexp_full_match(trim(regexp_replace(wage, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(wage, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) * (CASE WHEN trim(wage) LIKE '%K' THEN 1000 WHEN trim(wage) LIKE '%M' THEN 1000000 ELSE 1 END))) AS w,
                  avg(overall) AS mean_overall FROM cleaned GROUP BY club)
SELECT club, head_count, CAST(v AS DOUBLE) AS squad_value, CAST(w AS DOUBLE) AS wage_bill, mean_overall,
       CASE WHEN w <> 0 THEN CAST(v AS DOUBLE) / CAST(w AS DOUBLE) END AS value_per_wage FROM totals
