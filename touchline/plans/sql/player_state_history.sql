WITH states AS (
  SELECT DISTINCT player_id, updated_at, update_id, club, position, overall, value, wage FROM player_updates
  QUALIFY update_id = max(update_id) OVER (PARTITION BY player_id, updated_at)),
changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY player_id ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1
    OR club IS DISTINCT FROM lag(club) OVER w OR position IS DISTINCT FROM lag(position) OVER w
    OR overall IS DISTINCT FROM lag(overall) OVER w OR value IS DISTINCT FROM lag(value) OVER w
    OR wage IS DISTINCT FROM lag(wage) OVER w)
SELECT player_id, CAST(row_number() OVER w AS INTEGER) AS version, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       club, position, overall, value, wage
FROM changes WINDOW w AS (PARTITION BY player_id ORDER BY updated_at)
