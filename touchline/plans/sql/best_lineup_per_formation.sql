WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
all_slots AS (SELECT DISTINCT formation, slot, position FROM formation_slots),
per_slot AS (
  SELECT s.formation, c.club, s.slot, max(c.overall) AS rating
  FROM cleaned c JOIN all_slots s ON c.position = s.position GROUP BY s.formation, c.club, s.slot),
slot_counts AS (SELECT formation, count(DISTINCT slot) AS slots FROM all_slots GROUP BY formation),
totals AS (
  SELECT p.formation, p.club, count(p.rating) AS slots_filled, CAST(sum(p.rating) AS BIGINT) AS total_overall, k.slots
  FROM per_slot p JOIN slot_counts k ON p.formation = k.formation GROUP BY p.formation, p.club, k.slots)
SELECT formation, club, slots, total_overall,
       CAST(rank() OVER (PARTITION BY formation ORDER BY total_overall DESC) AS INTEGER) AS rank
FROM totals WHERE slots_filled = slots
