WITH first AS (
  SELECT update_id, player_id, updated_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at) AS rn FROM player_updates) WHERE rn = 1)
SELECT update_id, player_id, updated_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(updated_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM first WHERE epoch_us(received_at) - epoch_us(updated_at) > 3600000000
