-- Each deductible with its policy key and whether its own part has a limit, and a defined one.
SELECT d.deductible_id, lower(rtrim(p.policy_number)) AS policy_key, d.coverage_part_id,
       d.description AS label, d.amount,
       EXISTS (SELECT 1 FROM policy_limits pl WHERE pl.coverage_part_id = d.coverage_part_id) AS has_limit,
       EXISTS (SELECT 1 FROM policy_limits pl
               JOIN lookup_codes lc ON lc.code_set = 'limit_definition' AND lc.code = pl.limit_definition_id
               WHERE pl.coverage_part_id = d.coverage_part_id) AS has_defined_limit
FROM deductibles d
JOIN coverage_parts cp ON cp.coverage_part_id = d.coverage_part_id
JOIN policies p ON p.policy_id = cp.policy_id
