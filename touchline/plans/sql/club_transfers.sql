WITH once AS (SELECT DISTINCT update_id, player_id, updated_at, club FROM player_updates),
seq AS (SELECT *, lag(club) OVER (PARTITION BY player_id ORDER BY updated_at, update_id) AS from_club,
               row_number() OVER (PARTITION BY player_id ORDER BY updated_at, update_id) AS n FROM once)
SELECT update_id, player_id, updated_at, from_club, club AS to_club FROM seq WHERE n > 1 AND from_club IS DISTINCT FROM club
