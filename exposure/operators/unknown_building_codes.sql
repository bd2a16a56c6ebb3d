-- Occupancy and construction codes outside the class tables.
SELECT 'occupancy' AS code_kind, occupancy_code AS code, count(*) AS rows FROM buildings
WHERE occupancy_code IS NOT NULL AND occupancy_code NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 100) GROUP BY 2
UNION ALL
SELECT 'construction', construction_code, count(*) FROM buildings
WHERE construction_code IS NOT NULL AND construction_code NOT IN (1, 2, 3, 4, 5, 6, 100) GROUP BY 2
