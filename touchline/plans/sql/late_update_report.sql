WITH once AS (SELECT update_id, min(updated_at) AS updated_at, min(received_at) AS received_at FROM player_updates GROUP BY update_id),
delays AS (SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch(updated_at) / 86400) AS INTEGER) AS DATE) AS day,
                  epoch_us(received_at) - epoch_us(updated_at) AS delay_us FROM once)
SELECT day, count(*) AS updates, count(*) FILTER (WHERE delay_us > 3600000000) AS late_updates,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM delays GROUP BY day
