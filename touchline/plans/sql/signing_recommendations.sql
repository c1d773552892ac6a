WITH cleaned AS (
  SELECT club, position, player_id, overall, (CASE WHEN regexp_full_match(trim(translate(value, '€,MK', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(translate(value, '€,MK', '')) AS DECIMAL(28,8)) END * CASE WHEN trim(value) LIKE '%K' THEN 1000 WHEN trim(value) LIKE '%M' THEN 1000000 ELSE 1 END) AS price FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
squads AS (SELECT club, sum(price) AS worth FROM cleaned GROUP BY club),
eligible AS (SELECT DISTINCT s.formation, s.slot, c.* FROM cleaned AS c JOIN formation_slots AS s USING (position)),
seats AS (
  SELECT s.formation, s.slot, q.club, q.worth, max(e.overall) AS current_overall
  FROM (SELECT DISTINCT formation, slot FROM formation_slots) AS s CROSS JOIN squads AS q
  LEFT JOIN eligible AS e ON e.formation = s.formation AND e.slot = s.slot AND e.club = q.club GROUP BY ALL),
offers AS (SELECT formation, slot, player_id, overall, min(price) AS price FROM eligible WHERE price >= 0 GROUP BY ALL)
SELECT s.formation, s.club, s.slot, s.current_overall, o.player_id, o.overall, CAST(o.price AS DOUBLE) AS price
FROM seats AS s JOIN offers AS o
  ON o.formation = s.formation AND o.slot = s.slot AND o.price * 10 <= s.worth AND (s.current_overall IS NULL OR o.overall > s.current_overall)
ANTI JOIN cleaned AS c ON c.club = s.club AND c.player_id = o.player_id
QUALIFY row_number() OVER (PARTITION BY s.formation, s.club, s.slot ORDER BY o.overall DESC, o.price, o.player_id) = 1
