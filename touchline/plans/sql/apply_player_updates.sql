WITH effective AS (
  SELECT update_id, player_id, updated_at, club, position, overall, value, wage FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM player_updates) WHERE rn = 1),
merged AS (
  SELECT p.player_id, p.name, p.age, p.nationality,
         CASE WHEN e.player_id IS NULL THEN p.overall ELSE e.overall END AS overall, p.potential,
         CASE WHEN e.player_id IS NULL THEN p.club ELSE e.club END AS club,
         CASE WHEN e.player_id IS NULL THEN p.value ELSE e.value END AS value,
         CASE WHEN e.player_id IS NULL THEN p.wage ELSE e.wage END AS wage,
         p.preferred_foot,
         CASE WHEN e.player_id IS NULL THEN p.position ELSE e.position END AS position,
         p.jersey_number, p.joined, p.loaned_from, p.contract_valid_until, p.gk_diving, p.gk_handling, p.gk_kicking, p.gk_positioning, p.gk_reflexes, p.crossing, p.finishing, p.heading_accuracy, p.short_passing, p.volleys, p.dribbling, p.curve, p.fk_accuracy, p.long_passing, p.ball_control, p.acceleration, p.sprint_speed, p.agility, p.reactions, p.balance, p.shot_power, p.jumping, p.stamina, p.strength, p.long_shots, p.aggression, p.interceptions, p.positioning, p.vision, p.penalties, p.composure, p.marking, p.standing_tackle, p.sliding_tackle, p.release_clause
  FROM players p LEFT JOIN effective e ON p.player_id = e.player_id
  UNION ALL
  SELECT e.player_id, NULL, NULL, NULL, e.overall, NULL, e.club, e.value, e.wage, NULL, e.position,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM effective e WHERE e.player_id NOT IN (SELECT player_id FROM players))
SELECT * FROM merged
