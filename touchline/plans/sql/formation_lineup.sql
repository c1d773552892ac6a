WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL), slots AS (SELECT DISTINCT formation, slot, position FROM formation_slots WHERE formation = '4-4-2')
SELECT club, slot, player_id, overall FROM (
  SELECT c.club, s.slot, c.player_id, c.overall,
         row_number() OVER (PARTITION BY c.club, s.slot ORDER BY c.overall DESC, c.player_id ASC) AS rn
  FROM cleaned c JOIN slots s ON c.position = s.position)
WHERE rn = 1
