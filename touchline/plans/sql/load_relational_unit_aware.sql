SELECT CAST(overall AS INTEGER) AS overall, position, nationality, name, club,
       CAST(round(((CASE WHEN regexp_full_match(trim(regexp_replace(wage, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(wage, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) * (CASE WHEN trim(wage) LIKE '%K' THEN 1000 WHEN trim(wage) LIKE '%M' THEN 1000000 ELSE 1 END)), 0) AS DECIMAL(15,0)) AS wage, CAST(round(((CASE WHEN regexp_full_match(trim(regexp_replace(value, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(value, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) * (CASE WHEN trim(value) LIKE '%K' THEN 1000 WHEN trim(value) LIKE '%M' THEN 1000000 ELSE 1 END)), 0) AS DECIMAL(18,0)) AS value, CASE WHEN regexp_full_match(joined, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(joined, '%b %d, %Y') AS DATE) END AS joined, age
FROM players WHERE club IS NOT NULL AND position IS NOT NULL
