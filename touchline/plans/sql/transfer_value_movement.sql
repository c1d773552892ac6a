WITH once AS (SELECT DISTINCT update_id, player_id, updated_at, club FROM player_updates),
seq AS (SELECT *, lag(club) OVER (PARTITION BY player_id ORDER BY updated_at, update_id) AS from_club,
               row_number() OVER (PARTITION BY player_id ORDER BY updated_at, update_id) AS n FROM once),
moves AS (SELECT update_id, from_club, club AS to_club FROM seq WHERE n > 1 AND from_club IS DISTINCT FROM club),
vals AS (SELECT update_id, any_value(((CASE WHEN regexp_full_match(trim(regexp_replace(value, '[€,MK]', '', 'g')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(regexp_replace(value, '[€,MK]', '', 'g')) AS DECIMAL(28,8)) END) * (CASE WHEN trim(value) LIKE '%K' THEN 1000 WHEN trim(value) LIKE '%M' THEN 1000000 ELSE 1 END))) AS v FROM player_updates GROUP BY update_id)
SELECT m.from_club, m.to_club, count(*) AS transfers, CAST(sum(v.v) AS DOUBLE) AS value_euros
FROM moves m JOIN vals v ON m.update_id = v.update_id GROUP BY m.from_club, m.to_club
