-- Largest policy, flood, earthquake and windstorm deductible per policy key.
WITH facts AS (
  SELECT lower(rtrim(p.policy_number)) AS policy_key, lower(rtrim(d.description)) AS label, d.amount,
         EXISTS (SELECT 1 FROM policy_limits pl WHERE pl.coverage_part_id = d.coverage_part_id) AS has_limit,
         EXISTS (SELECT 1 FROM policy_limits pl
                 JOIN lookup_codes lc ON lc.code_set = 'limit_definition' AND lc.code = pl.limit_definition_id
                 WHERE pl.coverage_part_id = d.coverage_part_id) AS has_defined
  FROM deductibles d
  JOIN coverage_parts cp ON cp.coverage_part_id = d.coverage_part_id
  JOIN policies p ON p.policy_id = cp.policy_id
), agg AS (
  SELECT policy_key,
    CAST(MAX(CASE WHEN label = 'policy deductible' AND has_defined THEN amount END) AS DECIMAL(18,0)) AS policy_deductible,
    CAST(MAX(CASE WHEN label = 'flood' AND has_defined THEN amount END) AS DECIMAL(18,0)) AS flood_deductible,
    CAST(MAX(CASE WHEN label IN ('earthquake', 'california earthquake') AND has_limit THEN amount END) AS DECIMAL(18,0)) AS eq_deductible,
    CAST(MAX(CASE WHEN label IN ('windstorm', 'florida windstorm') AND has_defined THEN amount END) AS DECIMAL(18,0)) AS ws_deductible
  FROM facts GROUP BY 1
)
SELECT * FROM agg
WHERE policy_deductible IS NOT NULL OR flood_deductible IS NOT NULL
   OR eq_deductible IS NOT NULL OR ws_deductible IS NOT NULL
