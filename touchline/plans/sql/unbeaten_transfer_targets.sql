WITH offers AS (
  SELECT DISTINCT position, player_id, overall, age, (CASE WHEN regexp_full_match(trim(translate(value, '€,MK', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(translate(value, '€,MK', '')) AS DECIMAL(28,8)) END * CASE WHEN trim(value) LIKE '%K' THEN 1000 WHEN trim(value) LIKE '%M' THEN 1000000 ELSE 1 END) AS price
  FROM players WHERE club IS NOT NULL AND position IS NOT NULL AND age IS NOT NULL)
SELECT position, player_id, overall, age, CAST(price AS DOUBLE) AS price FROM offers AS o
WHERE price IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM offers AS b
  WHERE b.position = o.position AND b.overall >= o.overall AND b.age <= o.age AND b.price <= o.price
    AND (b.overall > o.overall OR b.age < o.age OR b.price < o.price))
