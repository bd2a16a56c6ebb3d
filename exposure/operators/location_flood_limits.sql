-- Per gated location, the greatest populated flood-limit value.
SELECT l.location_id,
  max(CASE WHEN regexp_full_match(trim(lp.value), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(lp.value) AS DECIMAL(18,0)) END) AS flood_limit
FROM location_properties lp
JOIN lookup_codes pd ON pd.code_set = 'property_definition' AND pd.code = lp.definition_id
JOIN risk_locations l ON l.location_id = lp.instance_id
JOIN policies p ON p.policy_id = l.policy_id
WHERE lower(rtrim(pd.description)) = 'flood limit (per location)'
  AND lp.value IS NOT NULL AND rtrim(lp.value) <> '0'
  AND lower(rtrim(p.policy_number)) IN (SELECT lower(rtrim(policy_number)) FROM policy_register)
  AND p.policy_id IN (
    SELECT cp.policy_id FROM coverage_parts cp
    JOIN policy_limits pl ON pl.coverage_part_id = cp.coverage_part_id
    JOIN lookup_codes lc ON lc.code_set = 'limit_definition' AND lc.code = pl.limit_definition_id)
GROUP BY 1
