SELECT 'player_id' AS column_name, count(*) - count(player_id) AS null_count, count(player_id) AS non_null_count FROM players
UNION ALL
SELECT 'name' AS column_name, count(*) - count(name) AS null_count, count(name) AS non_null_count FROM players
UNION ALL
SELECT 'age' AS column_name, count(*) - count(age) AS null_count, count(age) AS non_null_count FROM players
UNION ALL
SELECT 'nationality' AS column_name, count(*) - count(nationality) AS null_count, count(nationality) AS non_null_count FROM players
UNION ALL
SELECT 'overall' AS column_name, count(*) - count(overall) AS null_count, count(overall) AS non_null_count FROM players
UNION ALL
SELECT 'potential' AS column_name, count(*) - count(potential) AS null_count, count(potential) AS non_null_count FROM players
UNION ALL
SELECT 'club' AS column_name, count(*) - count(club) AS null_count, count(club) AS non_null_count FROM players
UNION ALL
SELECT 'value' AS column_name, count(*) - count(value) AS null_count, count(value) AS non_null_count FROM players
UNION ALL
SELECT 'wage' AS column_name, count(*) - count(wage) AS null_count, count(wage) AS non_null_count FROM players
UNION ALL
SELECT 'preferred_foot' AS column_name, count(*) - count(preferred_foot) AS null_count, count(preferred_foot) AS non_null_count FROM players
UNION ALL
SELECT 'position' AS column_name, count(*) - count(position) AS null_count, count(position) AS non_null_count FROM players
UNION ALL
SELECT 'jersey_number' AS column_name, count(*) - count(jersey_number) AS null_count, count(jersey_number) AS non_null_count FROM players
UNION ALL
SELECT 'joined' AS column_name, count(*) - count(joined) AS null_count, count(joined) AS non_null_count FROM players
UNION ALL
SELECT 'loaned_from' AS column_name, count(*) - count(loaned_from) AS null_count, count(loaned_from) AS non_null_count FROM players
UNION ALL
SELECT 'contract_valid_until' AS column_name, count(*) - count(contract_valid_until) AS null_count, count(contract_valid_until) AS non_null_count FROM players
UNION ALL
SELECT 'gk_diving' AS column_name, count(*) - count(gk_diving) AS null_count, count(gk_diving) AS non_null_count FROM players
UNION ALL
SELECT 'gk_handling' AS column_name, count(*) - count(gk_handling) AS null_count, count(gk_handling) AS non_null_count FROM players
UNION ALL
SELECT 'gk_kicking' AS column_name, count(*) - count(gk_kicking) AS null_count, count(gk_kicking) AS non_null_count FROM players
UNION ALL
SELECT 'gk_positioning' AS column_name, count(*) - count(gk_positioning) AS null_count, count(gk_positioning) AS non_null_count FROM players
UNION ALL
SELECT 'gk_reflexes' AS column_name, count(*) - count(gk_reflexes) AS null_count, count(gk_reflexes) AS non_null_count FROM players
UNION ALL
SELECT 'crossing' AS column_name, count(*) - count(crossing) AS null_count, count(crossing) AS non_null_count FROM players
UNION ALL
SELECT 'finishing' AS column_name, count(*) - count(finishing) AS null_count, count(finishing) AS non_null_count FROM players
UNION ALL
SELECT 'heading_accuracy' AS column_name, count(*) - count(heading_accuracy) AS null_count, count(heading_accuracy) AS non_null_count FROM players
UNION ALL
SELECT 'short_passing' AS column_name, count(*) - count(short_passing) AS null_count, count(short_passing) AS non_null_count FROM players
UNION ALL
SELECT 'volleys' AS column_name, count(*) - count(volleys) AS null_count, count(volleys) AS non_null_count FROM players
UNION ALL
SELECT 'dribbling' AS column_name, count(*) - count(dribbling) AS null_count, count(dribbling) AS non_null_count FROM players
UNION ALL
SELECT 'curve' AS column_name, count(*) - count(curve) AS null_count, count(curve) AS non_null_count FROM players
UNION ALL
SELECT 'fk_accuracy' AS column_name, count(*) - count(fk_accuracy) AS null_count, count(fk_accuracy) AS non_null_count FROM players
UNION ALL
SELECT 'long_passing' AS column_name, count(*) - count(long_passing) AS null_count, count(long_passing) AS non_null_count FROM players
UNION ALL
SELECT 'ball_control' AS column_name, count(*) - count(ball_control) AS null_count, count(ball_control) AS non_null_count FROM players
UNION ALL
SELECT 'acceleration' AS column_name, count(*) - count(acceleration) AS null_count, count(acceleration) AS non_null_count FROM players
UNION ALL
SELECT 'sprint_speed' AS column_name, count(*) - count(sprint_speed) AS null_count, count(sprint_speed) AS non_null_count FROM players
UNION ALL
SELECT 'agility' AS column_name, count(*) - count(agility) AS null_count, count(agility) AS non_null_count FROM players
UNION ALL
SELECT 'reactions' AS column_name, count(*) - count(reactions) AS null_count, count(reactions) AS non_null_count FROM players
UNION ALL
SELECT 'balance' AS column_name, count(*) - count(balance) AS null_count, count(balance) AS non_null_count FROM players
UNION ALL
SELECT 'shot_power' AS column_name, count(*) - count(shot_power) AS null_count, count(shot_power) AS non_null_count FROM players
UNION ALL
SELECT 'jumping' AS column_name, count(*) - count(jumping) AS null_count, count(jumping) AS non_null_count FROM players
UNION ALL
SELECT 'stamina' AS column_name, count(*) - count(stamina) AS null_count, count(stamina) AS non_null_count FROM players
UNION ALL
SELECT 'strength' AS column_name, count(*) - count(strength) AS null_count, count(strength) AS non_null_count FROM players
UNION ALL
SELECT 'long_shots' AS column_name, count(*) - count(long_shots) AS null_count, count(long_shots) AS non_null_count FROM players
UNION ALL
SELECT 'aggression' AS column_name, count(*) - count(aggression) AS null_count, count(aggression) AS non_null_count FROM players
UNION ALL
SELECT 'interceptions' AS column_name, count(*) - count(interceptions) AS null_count, count(interceptions) AS non_null_count FROM players
UNION ALL
SELECT 'positioning' AS column_name, count(*) - count(positioning) AS null_count, count(positioning) AS non_null_count FROM players
UNION ALL
SELECT 'vision' AS column_name, count(*) - count(vision) AS null_count, count(vision) AS non_null_count FROM players
UNION ALL
SELECT 'penalties' AS column_name, count(*) - count(penalties) AS null_count, count(penalties) AS non_null_count FROM players
UNION ALL
SELECT 'composure' AS column_name, count(*) - count(composure) AS null_count, count(composure) AS non_null_count FROM players
UNION ALL
SELECT 'marking' AS column_name, count(*) - count(marking) AS null_count, count(marking) AS non_null_count FROM players
UNION ALL
SELECT 'standing_tackle' AS column_name, count(*) - count(standing_tackle) AS null_count, count(standing_tackle) AS non_null_count FROM players
UNION ALL
SELECT 'sliding_tackle' AS column_name, count(*) - count(sliding_tackle) AS null_count, count(sliding_tackle) AS non_null_count FROM players
UNION ALL
SELECT 'release_clause' AS column_name, count(*) - count(release_clause) AS null_count, count(release_clause) AS non_null_count FROM players
