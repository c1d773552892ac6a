WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
totals AS (SELECT club, count(DISTINCT player_id) AS head_count, CAST(sum(CASE WHEN regexp_full_match(trim(regexp_replace(value, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(value, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) AS DOUBLE) AS total_value,
                  CAST(sum(CASE WHEN regexp_full_match(trim(regexp_replace(wage, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(wage, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) AS DOUBLE) AS total_wage FROM cleaned GROUP BY club)
SELECT club, head_count, total_value, total_wage, CAST(CASE WHEN head_count IS NULL THEN 1 + count(head_count) OVER () ELSE rank() OVER (ORDER BY head_count DESC NULLS LAST) END AS INTEGER) AS head_count_rank,
       CAST(CASE WHEN total_value IS NULL THEN 1 + count(total_value) OVER () ELSE rank() OVER (ORDER BY total_value DESC NULLS LAST) END AS INTEGER) AS value_rank, CAST(CASE WHEN total_wage IS NULL THEN 1 + count(total_wage) OVER () ELSE rank() OVER (ORDER BY total_wage DESC NULLS LAST) END AS INTEGER) AS wage_rank FROM totals
