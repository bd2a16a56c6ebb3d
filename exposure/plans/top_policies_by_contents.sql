-- The hundred policy numbers with the largest contents on the sheet.
WITH loc AS (
  SELECT policy_number, location_id, max(contents) AS c
  FROM ${sheet} s WHERE location_id IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT policy_number, CAST(sum(c) AS DECIMAL(28,0)) AS total_contents, count(*) AS locations FROM loc GROUP BY 1
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY total_contents DESC NULLS LAST, policy_number ASC) AS INTEGER) AS rank,
         policy_number, total_contents, locations
  FROM t
)
SELECT * FROM r WHERE rank <= 100
