WITH rows_now AS (
  SELECT club, player_id, (CASE WHEN regexp_full_match(trim(translate(value, '€,MK', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(translate(value, '€,MK', '')) AS DECIMAL(28,8)) END * CASE WHEN trim(value) LIKE '%K' THEN 1000 WHEN trim(value) LIKE '%M' THEN 1000000 ELSE 1 END) AS euros, loaned_from,
         CASE WHEN regexp_full_match(contract_valid_until, '[0-9]{4}') THEN CAST(contract_valid_until AS INTEGER)
              WHEN regexp_full_match(contract_valid_until, '[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}') THEN year(try_strptime(contract_valid_until, '%b %d, %Y')) END AS last_year
  FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
moves AS (SELECT *, CASE WHEN last_year <= 2027 THEN loaned_from ELSE club END AS next_club FROM rows_now),
now_squads AS (SELECT club, list(DISTINCT player_id) AS ids, sum(euros) AS worth FROM moves GROUP BY club),
next_squads AS (SELECT next_club AS club, list(DISTINCT player_id) AS ids, sum(euros) AS worth FROM moves WHERE next_club IS NOT NULL GROUP BY next_club)
SELECT coalesce(a.club, b.club) AS club, coalesce(len(a.ids), 0) AS players_now,
       coalesce(len(a.ids), 0) - coalesce(len(list_intersect(a.ids, b.ids)), 0) AS players_lost,
       coalesce(len(b.ids), 0) - coalesce(len(list_intersect(a.ids, b.ids)), 0) AS players_gained,
       coalesce(len(b.ids), 0) AS players_next, CAST(a.worth AS DOUBLE) AS value_now, CAST(b.worth AS DOUBLE) AS value_next
FROM now_squads AS a FULL JOIN next_squads AS b ON a.club = b.club
