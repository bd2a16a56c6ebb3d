-- Deductibles whose own part has no limit, or only limits of undefined kinds.
SELECT d.deductible_id, d.coverage_part_id, d.description, d.amount,
  CASE WHEN NOT EXISTS (SELECT 1 FROM policy_limits pl WHERE pl.coverage_part_id = d.coverage_part_id) THEN 'no_limit'
       ELSE 'undefined_limit_only' END AS reason
FROM deductibles d
WHERE NOT EXISTS (SELECT 1 FROM policy_limits pl
                  JOIN lookup_codes lc ON lc.code_set = 'limit_definition' AND lc.code = pl.limit_definition_id
                  WHERE pl.coverage_part_id = d.coverage_part_id)
