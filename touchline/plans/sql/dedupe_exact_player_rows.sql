SELECT player_id, name, age, nationality, overall, potential, club, value, wage, preferred_foot, position, jersey_number, joined, loaned_from, contract_valid_until, gk_diving, gk_handling, gk_kicking, gk_positioning, gk_reflexes, crossing, finishing, heading_accuracy, short_passing, volleys, dribbling, curve, fk_accuracy, long_passing, ball_control, acceleration, sprint_speed, agility, reactions, balance, shot_power, jumping, stamina, strength, long_shots, aggression, interceptions, positioning, vision, penalties, composure, marking, standing_tackle, sliding_tackle, release_clause, count(*) AS copies FROM players GROUP BY ALL
