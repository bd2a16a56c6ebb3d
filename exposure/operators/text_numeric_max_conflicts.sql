-- Locations whose greatest amount attribute by text differs from the greatest by number.
WITH props AS (
  SELECT lp.instance_id AS location_id, lower(rtrim(pd.description)) AS attribute_name, lp.value
  FROM location_properties lp
  JOIN (SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'property_definition') pd
    ON pd.code = lp.definition_id
  WHERE lower(rtrim(pd.description)) IN ('value at risk', 'earthquake limit (per location)', 'windstorm limit (per location)')
), g AS (
  SELECT location_id, attribute_name, max(value) AS tmax,
    max(CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(value) AS DECIMAL(18,0)) END) AS numeric_max
  FROM props GROUP BY 1, 2
), c AS (
  SELECT location_id, attribute_name,
    CASE WHEN regexp_full_match(trim(tmax), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tmax) AS DECIMAL(18,0)) END AS text_max,
    numeric_max
  FROM g
)
SELECT * FROM c WHERE text_max IS DISTINCT FROM numeric_max
