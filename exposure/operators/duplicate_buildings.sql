-- Locations with several building rows; distinct rows ignore the description.
WITH d AS (
  SELECT location_id, count(*) AS n FROM buildings
  GROUP BY location_id, year_built, number_of_stories, occupancy_code, occupancy_custom,
           construction_code, construction_custom
)
SELECT location_id, sum(n)::BIGINT AS building_rows, count(*) AS distinct_buildings
FROM d GROUP BY 1 HAVING sum(n) > 1
