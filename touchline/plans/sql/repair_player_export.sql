SELECT DISTINCT
  player_id,
  nullif(trim(name, white), '') AS name,
  age,
  nullif(trim(nationality, white), '') AS nationality,
  overall, potential,
  nullif(trim(club, white), '') AS club,
  CASE WHEN regexp_full_match(upper(translate(value, white || ',', '')), '(€|EUR)?[0-9]+([.][0-9]+)?[KM]?') THEN CAST(round(CAST(regexp_extract(upper(translate(value, white || ',', '')), '^(€|EUR)?([0-9]+([.][0-9]+)?)[KM]?$', 2) AS DECIMAL(28,8)) * CASE WHEN upper(value) LIKE '%K%' THEN 1000 WHEN upper(value) LIKE '%M%' THEN 1000000 ELSE 1 END) AS DECIMAL(20,0)) END AS value,
  CASE WHEN regexp_full_match(upper(translate(wage, white || ',', '')), '(€|EUR)?[0-9]+([.][0-9]+)?[KM]?') THEN CAST(round(CAST(regexp_extract(upper(translate(wage, white || ',', '')), '^(€|EUR)?([0-9]+([.][0-9]+)?)[KM]?$', 2) AS DECIMAL(28,8)) * CASE WHEN upper(wage) LIKE '%K%' THEN 1000 WHEN upper(wage) LIKE '%M%' THEN 1000000 ELSE 1 END) AS DECIMAL(20,0)) END AS wage,
  CASE lower(nullif(trim(preferred_foot, white), '')) WHEN 'left' THEN 'Left' WHEN 'right' THEN 'Right' END AS preferred_foot,
  upper(nullif(trim(position, white), '')) AS position,
  jersey_number,
  CASE WHEN regexp_full_match(nullif(trim(joined, white), ''), '[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(nullif(trim(joined, white), ''), '%b %d, %Y') AS DATE) END AS joined,
  nullif(trim(loaned_from, white), '') AS loaned_from,
  nullif(trim(contract_valid_until, white), '') AS contract_valid_until,
  gk_diving, gk_handling, gk_kicking, gk_positioning, gk_reflexes, crossing, finishing, heading_accuracy, short_passing, volleys, dribbling, curve, fk_accuracy, long_passing, ball_control, acceleration, sprint_speed, agility, reactions, balance, shot_power, jumping, stamina, strength, long_shots, aggression, interceptions, positioning, vision, penalties, composure, marking, standing_tackle, sliding_tackle,
  CASE WHEN regexp_full_match(upper(translate(release_clause, white || ',', '')), '(€|EUR)?[0-9]+([.][0-9]+)?[KM]?') THEN CAST(round(CAST(regexp_extract(upper(translate(release_clause, white || ',', '')), '^(€|EUR)?([0-9]+([.][0-9]+)?)[KM]?$', 2) AS DECIMAL(28,8)) * CASE WHEN upper(release_clause) LIKE '%K%' THEN 1000 WHEN upper(release_clause) LIKE '%M%' THEN 1000000 ELSE 1 END) AS DECIMAL(20,0)) END AS release_clause
FROM players, (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS white)
