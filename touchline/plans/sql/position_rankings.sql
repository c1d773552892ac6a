WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
totals AS (SELECT position, count(DISTINCT player_id) AS head_count, CAST(avg(CASE WHEN regexp_full_match(trim(regexp_replace(wage, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(wage, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) AS DOUBLE) AS avg_wage
           FROM cleaned GROUP BY position)
SELECT position, head_count, avg_wage, CAST(CASE WHEN head_count IS NULL THEN 1 + count(head_count) OVER () ELSE rank() OVER (ORDER BY head_count DESC NULLS LAST) END AS INTEGER) AS head_count_rank, CAST(CASE WHEN avg_wage IS NULL THEN 1 + count(avg_wage) OVER () ELSE rank() OVER (ORDER BY avg_wage DESC NULLS LAST) END AS INTEGER) AS wage_rank FROM totals
