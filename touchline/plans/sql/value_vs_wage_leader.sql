WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
totals AS (SELECT club, CAST(sum(CASE WHEN regexp_full_match(trim(regexp_replace(value, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(value, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) AS DOUBLE) AS total_value, CAST(sum(CASE WHEN regexp_full_match(trim(regexp_replace(wage, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(wage, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) AS DOUBLE) AS total_wage
           FROM cleaned GROUP BY club),
v AS (SELECT club, total_value FROM totals ORDER BY total_value DESC NULLS LAST, club ASC LIMIT 1),
w AS (SELECT club, total_wage FROM totals ORDER BY total_wage DESC NULLS LAST, club ASC LIMIT 1)
SELECT v.club AS value_club, v.total_value, w.club AS wage_club, w.total_wage, v.club = w.club AS same_club
FROM v CROSS JOIN w
