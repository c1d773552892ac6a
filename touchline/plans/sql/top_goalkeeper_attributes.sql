WITH cleaned AS (SELECT * FROM players WHERE club IS NOT NULL AND position IS NOT NULL),
means AS (UNPIVOT (SELECT avg(gk_diving) AS gk_diving, avg(gk_handling) AS gk_handling, avg(gk_kicking) AS gk_kicking, avg(gk_positioning) AS gk_positioning, avg(gk_reflexes) AS gk_reflexes FROM cleaned WHERE position = 'GK')
          ON gk_diving, gk_handling, gk_kicking, gk_positioning, gk_reflexes INTO NAME attribute VALUE mean),
ranked AS (SELECT attribute, mean, row_number() OVER (ORDER BY mean DESC, attribute ASC) AS rank FROM means WHERE mean IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, attribute, mean FROM ranked WHERE rank <= 4
