WITH changes AS (
  SELECT player_id, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day, arg_max({'club': club, 'position': position, 'wage': wage}, {'at': updated_at, 'id': update_id}) AS state
  FROM player_updates GROUP BY ALL),
days AS (SELECT unnest(generate_series((SELECT min(day) FROM changes), (SELECT max(day) FROM changes), INTERVAL 1 DAY))::DATE AS day),
people AS (SELECT player_id, club, position, wage FROM players UNION ALL
  SELECT DISTINCT player_id, NULL, NULL, NULL FROM player_updates WHERE player_id NOT IN (SELECT player_id FROM players)),
merged AS (
  SELECT d.day, p.player_id, CASE WHEN c.state IS NULL THEN p.club ELSE c.state.club END AS club,
         CASE WHEN c.state IS NULL THEN p.position ELSE c.state.position END AS position, CASE WHEN c.state IS NULL THEN p.wage ELSE c.state.wage END AS wage
  FROM people AS p CROSS JOIN days AS d ASOF LEFT JOIN changes AS c ON c.player_id = p.player_id AND d.day >= c.day),
priced AS (SELECT wage, (CASE WHEN regexp_full_match(trim(translate(wage, '€,MK', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(translate(wage, '€,MK', '')) AS DECIMAL(28,8)) END * CASE WHEN trim(wage) LIKE '%K' THEN 1000 WHEN trim(wage) LIKE '%M' THEN 1000000 ELSE 1 END) AS euros FROM (SELECT DISTINCT wage FROM merged)),
bills AS (
  SELECT club, day, count(DISTINCT player_id) AS players, sum(euros) AS bill
  FROM merged LEFT JOIN priced USING (wage) WHERE club IS NOT NULL AND position IS NOT NULL GROUP BY club, day),
every_day AS (
  SELECT club, day, coalesce(players, 0) AS players, bill FROM (SELECT DISTINCT club FROM bills) CROSS JOIN days LEFT JOIN bills USING (club, day))
SELECT club, day, players, CAST(bill AS DOUBLE) AS wage_bill FROM every_day
WINDOW w AS (PARTITION BY club ORDER BY day)
QUALIFY players <> coalesce(lag(players) OVER w, 0) OR bill IS DISTINCT FROM lag(bill) OVER w
