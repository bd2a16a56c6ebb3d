-- Contents and peril limits of in-force locations accumulated per country and state.
WITH loc AS (
  SELECT country_code, state, location_id, max(contents) AS c, max(eq_limit) AS e, max(ws_limit) AS w, max(flood_limit) AS f
  FROM ${sheet} s WHERE location_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT country_code, state, count(*) AS locations,
  CAST(sum(c) AS DECIMAL(28,0)) AS total_contents, CAST(sum(e) AS DECIMAL(28,0)) AS total_eq_limit,
  CAST(sum(w) AS DECIMAL(28,0)) AS total_ws_limit, CAST(sum(f) AS DECIMAL(28,0)) AS total_flood_limit
FROM loc GROUP BY 1, 2
