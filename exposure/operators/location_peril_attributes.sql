-- Per located location: contents, EQ and WS limits from the greatest attribute text.
WITH props AS (
  SELECT lp.instance_id AS location_id, lp.value, lower(rtrim(pd.description)) AS aname
  FROM location_properties lp
  JOIN (SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'property_definition') pd
    ON pd.code = lp.definition_id
), t AS (
  SELECT location_id,
         max(CASE WHEN aname = 'value at risk' THEN value END) AS c,
         max(CASE WHEN aname = 'earthquake limit (per location)' THEN value END) AS e,
         max(CASE WHEN aname = 'windstorm limit (per location)' THEN value END) AS w
  FROM props GROUP BY 1
)
SELECT l.location_id,
  CASE WHEN regexp_full_match(trim(t.c), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(t.c) AS DECIMAL(18,0)) END AS contents,
  CASE WHEN regexp_full_match(trim(t.e), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(t.e) AS DECIMAL(18,0)) END AS eq_limit,
  CASE WHEN regexp_full_match(trim(t.w), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(t.w) AS DECIMAL(18,0)) END AS ws_limit
FROM risk_locations l
LEFT JOIN t ON t.location_id = l.location_id
WHERE l.policy_id IN (SELECT policy_id FROM policies)
