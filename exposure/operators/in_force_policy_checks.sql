-- Per in-force policy, the facts that decide whether it reaches the rate sheet.
WITH header AS (
  SELECT DISTINCT lower(rtrim(p.policy_number)) AS policy_key,
         CAST(p.effective_date AS DATE) AS eff, CAST(p.expiration_date AS DATE) AS exp, dv.description AS product
  FROM policies p
  JOIN coverage_parts cp ON cp.policy_id = p.policy_id
  JOIN policy_limits pl ON pl.coverage_part_id = cp.coverage_part_id
  JOIN lookup_codes ld ON ld.code_set = 'limit_definition' AND ld.code = pl.limit_definition_id
  LEFT JOIN (SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'division') dv ON dv.code = p.division_id
  WHERE lower(rtrim(ld.description)) = 'policy limit' AND p.policy_id IN (SELECT policy_id FROM risk_locations)
)
SELECT p.policy_id, p.policy_number,
  EXISTS (SELECT 1 FROM risk_locations l WHERE l.policy_id = p.policy_id
          AND (l.removed_at IS NULL OR l.removed_at > CAST(${as_of} AS TIMESTAMP))) AS has_active_location,
  EXISTS (SELECT 1 FROM header h WHERE h.policy_key = lower(rtrim(p.policy_number))) AS has_header,
  EXISTS (SELECT 1 FROM header h WHERE h.policy_key = lower(rtrim(p.policy_number))
          AND ${as_of} BETWEEN h.eff AND h.exp) AS has_in_force_header,
  EXISTS (SELECT 1 FROM header h WHERE h.policy_key = lower(rtrim(p.policy_number))
          AND ${as_of} BETWEEN h.eff AND h.exp
          AND h.product IS NOT NULL AND lower(rtrim(h.product)) <> 'specie') AS product_rated
FROM policies p
WHERE ${as_of} BETWEEN CAST(p.effective_date AS DATE) AND CAST(p.expiration_date AS DATE)
