WITH effective AS (
  SELECT update_id, player_id, updated_at, club, position, overall, value, wage FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM player_updates) WHERE rn = 1)
SELECT * FROM effective
