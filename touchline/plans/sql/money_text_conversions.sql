WITH texts AS (SELECT DISTINCT text FROM (
  SELECT 'value' AS column_name, value AS text FROM players WHERE value IS NOT NULL
  UNION ALL SELECT 'wage' AS column_name, wage AS text FROM players WHERE wage IS NOT NULL
  UNION ALL SELECT 'release_clause' AS column_name, release_clause AS text FROM players WHERE release_clause IS NOT NULL))
SELECT text, CAST(CASE WHEN regexp_full_match(trim(regexp_replace(text, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(text, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END AS DOUBLE) AS magnitude, (CAST(CASE WHEN abs(CASE WHEN regexp_full_match(trim(regexp_replace(text, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(text, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) < 9999999999.5 THEN CAST(CASE WHEN regexp_full_match(trim(regexp_replace(text, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(text, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END AS DECIMAL(10,0)) END AS DECIMAL(15,0)) * 1000) AS as_wage,
       (CAST(CASE WHEN abs(CASE WHEN regexp_full_match(trim(regexp_replace(text, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(text, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) < 9999999999.5 THEN CAST(CASE WHEN regexp_full_match(trim(regexp_replace(text, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(text, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END AS DECIMAL(10,0)) END AS DECIMAL(18,0)) * 1000000) AS as_value, CAST(round(((CASE WHEN regexp_full_match(trim(regexp_replace(text, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(text, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) * (CASE WHEN trim(text) LIKE '%K' THEN 1000 WHEN trim(text) LIKE '%M' THEN 1000000 ELSE 1 END)), 0) AS DECIMAL(20,0)) AS euros
FROM texts
