WITH arrivals AS (
  SELECT update_id, player_id, updated_at, club, min(received_at) AS received_at FROM player_updates GROUP BY ALL),
seen AS (
  SELECT *, max({'at': updated_at, 'id': update_id}) OVER (PARTITION BY player_id ORDER BY received_at, updated_at, update_id) AS newest FROM arrivals),
in_time AS (SELECT * FROM seen WHERE newest.id = update_id)
SELECT update_id, player_id, updated_at, lag(club) OVER w AS from_club, club AS to_club FROM in_time
WINDOW w AS (PARTITION BY player_id ORDER BY received_at, updated_at, update_id)
QUALIFY row_number() OVER w > 1 AND club IS DISTINCT FROM lag(club) OVER w
