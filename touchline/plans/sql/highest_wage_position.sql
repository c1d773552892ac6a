WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
per_position AS (SELECT position, CAST(avg(CASE WHEN regexp_full_match(trim(regexp_replace(wage, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(wage, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) AS DOUBLE) AS avg_wage FROM cleaned GROUP BY position)
SELECT position, avg_wage FROM per_position WHERE avg_wage IS NOT NULL ORDER BY avg_wage DESC, position ASC LIMIT 1
