-- Per located location, the rounded sum of its policy's flood limits.
SELECT l.location_id, CAST(sum(pl.amount) AS DECIMAL(18,0)) AS flood_limit_total
FROM risk_locations l
JOIN policies p ON p.policy_id = l.policy_id
JOIN coverage_parts cp ON cp.policy_id = p.policy_id
JOIN policy_limits pl ON pl.coverage_part_id = cp.coverage_part_id
JOIN lookup_codes ld ON ld.code_set = 'limit_definition' AND ld.code = pl.limit_definition_id
WHERE lower(rtrim(ld.description)) = 'flood'
GROUP BY 1
