WITH states AS (
  SELECT DISTINCT update_id, player_id, updated_at, club, overall, CAST((CASE WHEN regexp_full_match(trim(translate(value, '€,MK', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(translate(value, '€,MK', '')) AS DECIMAL(28,8)) END * CASE WHEN trim(value) LIKE '%K' THEN 1000 WHEN trim(value) LIKE '%M' THEN 1000000 ELSE 1 END) AS DOUBLE) AS value_euros FROM player_updates),
moves AS (
  SELECT *, updated_at + INTERVAL 4320 HOUR AS until FROM states
  WINDOW w AS (PARTITION BY player_id ORDER BY updated_at, update_id)
  QUALIFY row_number() OVER w > 1 AND club IS DISTINCT FROM lag(club) OVER w),
outcomes AS (
  SELECT m.update_id, arg_max(s.update_id, {'at': s.updated_at, 'id': s.update_id}) AS later_id
  FROM moves AS m JOIN states AS s ON s.player_id = m.player_id AND s.updated_at <= m.until GROUP BY m.update_id),
feed AS (SELECT max(updated_at) AS last_update FROM player_updates)
SELECT m.update_id, m.player_id, m.updated_at, m.club AS to_club, m.overall, m.value_euros,
       CASE WHEN until <= last_update THEN s.club END AS later_club, CASE WHEN until <= last_update THEN s.overall END AS later_overall,
       CASE WHEN until <= last_update THEN s.value_euros END AS later_value_euros
FROM moves AS m JOIN outcomes USING (update_id) JOIN states AS s ON s.update_id = later_id CROSS JOIN feed
