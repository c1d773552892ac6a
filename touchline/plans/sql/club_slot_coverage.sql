WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL), slots AS (SELECT DISTINCT formation, slot, position FROM formation_slots WHERE formation = '4-4-2'),
per_slot AS (
  SELECT s.formation, c.club, s.slot, max(c.overall) AS rating
  FROM cleaned c JOIN slots s ON c.position = s.position GROUP BY s.formation, c.club, s.slot),
slot_counts AS (SELECT formation, count(DISTINCT slot) AS slots FROM slots GROUP BY formation),
totals AS (
  SELECT p.formation, p.club, count(p.rating) AS slots_filled, CAST(sum(p.rating) AS BIGINT) AS total_overall, k.slots
  FROM per_slot p JOIN slot_counts k ON p.formation = k.formation GROUP BY p.formation, p.club, k.slots)
SELECT club, slots_filled, slots_filled = slots AS complete, total_overall,
       CAST(CASE WHEN slots_filled = slots THEN rank() OVER (PARTITION BY slots_filled = slots ORDER BY total_overall DESC) END AS INTEGER) AS strength_rank
FROM totals
