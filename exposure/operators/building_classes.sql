-- Occupancy and construction labels of every building row.
SELECT location_id,
  substr(CASE occupancy_code
    WHEN 1 THEN 'Single Family Home' WHEN 2 THEN 'Co-Op/Condo' WHEN 3 THEN 'Museum'
    WHEN 4 THEN 'Exhibition Space' WHEN 5 THEN 'Fine Arts Storage' WHEN 6 THEN 'Warehouse'
    WHEN 7 THEN 'Gallery' WHEN 8 THEN 'Office' WHEN 9 THEN 'Retail' WHEN 10 THEN 'Wholesale'
    WHEN 100 THEN occupancy_custom END, 1, 30) AS occupancy_type,
  CASE construction_code
    WHEN 1 THEN 'Frame' WHEN 2 THEN 'Joisted Masonry' WHEN 3 THEN 'Noncombustible'
    WHEN 4 THEN 'Masonry Noncombustible' WHEN 5 THEN 'Modified Fire Resistive' WHEN 6 THEN 'Fire Resistive'
    WHEN 100 THEN construction_custom END AS construction_type,
  construction_code AS construction_type_code
FROM buildings
