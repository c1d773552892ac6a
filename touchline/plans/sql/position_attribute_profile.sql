WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
means AS (UNPIVOT (SELECT position, avg(gk_diving) AS gk_diving, avg(gk_handling) AS gk_handling, avg(gk_kicking) AS gk_kicking, avg(gk_positioning) AS gk_positioning, avg(gk_reflexes) AS gk_reflexes, avg(crossing) AS crossing, avg(finishing) AS finishing, avg(heading_accuracy) AS heading_accuracy, avg(short_passing) AS short_passing, avg(volleys) AS volleys, avg(dribbling) AS dribbling, avg(curve) AS curve, avg(fk_accuracy) AS fk_accuracy, avg(long_passing) AS long_passing, avg(ball_control) AS ball_control, avg(acceleration) AS acceleration, avg(sprint_speed) AS sprint_speed, avg(agility) AS agility, avg(reactions) AS reactions, avg(balance) AS balance, avg(shot_power) AS shot_power, avg(jumping) AS jumping, avg(stamina) AS stamina, avg(strength) AS strength, avg(long_shots) AS long_shots, avg(aggression) AS aggression, avg(interceptions) AS interceptions, avg(positioning) AS positioning, avg(vision) AS vision, avg(penalties) AS penalties, avg(composure) AS composure, avg(marking) AS marking, avg(standing_tackle) AS standing_tackle, avg(sliding_tackle) AS sliding_tackle FROM cleaned GROUP BY position)
          ON gk_diving, gk_handling, gk_kicking, gk_positioning, gk_reflexes, crossing, finishing, heading_accuracy, short_passing, volleys, dribbling, curve, fk_accuracy, long_passing, ball_control, acceleration, sprint_speed, agility, reactions, balance, shot_power, jumping, stamina, strength, long_shots, aggression, interceptions, positioning, vision, penalties, composure, marking, standing_tackle, sliding_tackle INTO NAME attribute VALUE mean)
SELECT position, attribute, mean, CAST(row_number() OVER (PARTITION BY position ORDER BY mean DESC, attribute ASC) AS INTEGER) AS rank
FROM means WHERE mean IS NOT NULL
