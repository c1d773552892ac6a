SELECT update_id, any_value(player_id) AS player_id, any_value(updated_at) AS updated_at, any_value(club) AS club,
       any_value(position) AS position, any_value(overall) AS overall, any_value(value) AS value, any_value(wage) AS wage,
       min(received_at) AS first_received, count(*) AS deliveries
FROM player_updates GROUP BY update_id
