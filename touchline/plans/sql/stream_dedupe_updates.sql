SELECT update_id, player_id, updated_at, club, position, overall, value, wage, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at) AS rn FROM player_updates) WHERE rn = 1
