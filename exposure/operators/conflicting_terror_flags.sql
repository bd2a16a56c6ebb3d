-- Policy keys whose TRIA or terrorism limits give both answers.
SELECT lower(rtrim(p.policy_number)) AS policy_key,
       CASE WHEN lower(rtrim(ld.description)) = 'tria' THEN 'tria' ELSE 'terror' END AS kind
FROM policy_limits pl
JOIN coverage_parts cp ON cp.coverage_part_id = pl.coverage_part_id
JOIN policies p ON p.policy_id = cp.policy_id
JOIN lookup_codes ld ON ld.code_set = 'limit_definition' AND ld.code = pl.limit_definition_id
WHERE lower(rtrim(ld.description)) IN ('tria', 'terrorism')
  AND p.policy_id IN (SELECT policy_id FROM risk_locations)
GROUP BY 1, 2
HAVING count(DISTINCT CASE WHEN pl.is_not_covered THEN 'N' ELSE 'Y' END) > 1
