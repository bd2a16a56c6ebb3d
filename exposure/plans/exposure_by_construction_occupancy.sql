-- In-force locations and contents per construction and occupancy class.
WITH loc AS (
  SELECT construction_type, occupancy_type, location_id, max(contents) AS c
  FROM ${sheet} s WHERE location_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT construction_type, occupancy_type, count(*) AS locations, CAST(sum(c) AS DECIMAL(28,0)) AS total_contents
FROM loc GROUP BY 1, 2
