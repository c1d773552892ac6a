WITH once AS (SELECT DISTINCT update_id, updated_at FROM player_updates)
SELECT to_timestamp(floor(epoch(updated_at) / 3600) * 3600) AS window_start, count(*) AS updates FROM once GROUP BY 1
