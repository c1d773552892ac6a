SELECT count(*) AS source_rows,
  count(*) FILTER (WHERE club IS NULL OR position IS NULL) AS dropped_rows,
  count(*) FILTER (WHERE club IS NOT NULL AND position IS NOT NULL) AS loaded_rows,
  count(*) FILTER (WHERE club IS NOT NULL AND position IS NOT NULL AND joined IS NOT NULL AND (CASE WHEN regexp_full_match(joined, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(joined, '%b %d, %Y') AS DATE) END) IS NULL) AS bad_joined,
  count(*) FILTER (WHERE club IS NOT NULL AND position IS NOT NULL AND wage IS NOT NULL AND ((CAST(CASE WHEN abs(CASE WHEN regexp_full_match(trim(regexp_replace(wage, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(wage, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) < 9999999999.5 THEN CAST(CASE WHEN regexp_full_match(trim(regexp_replace(wage, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(wage, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END AS DECIMAL(10,0)) END AS DECIMAL(15,0)) * 1000)) IS NULL) AS bad_wage,
  count(*) FILTER (WHERE club IS NOT NULL AND position IS NOT NULL AND value IS NOT NULL AND ((CAST(CASE WHEN abs(CASE WHEN regexp_full_match(trim(regexp_replace(value, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(value, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) < 9999999999.5 THEN CAST(CASE WHEN regexp_full_match(trim(regexp_replace(value, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(value, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END AS DECIMAL(10,0)) END AS DECIMAL(18,0)) * 1000000)) IS NULL) AS bad_value
FROM players
