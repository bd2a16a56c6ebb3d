-- Insured locations at the valuation date with their policy's term and premium.
WITH spine AS (
  SELECT DISTINCT p.policy_number, l.location_id, l.sequence AS location_number
  FROM policies p
  LEFT JOIN risk_locations l ON l.policy_id = p.policy_id
  WHERE l.removed_at IS NULL OR l.removed_at > CAST(${as_of} AS TIMESTAMP)
), header AS (
  SELECT DISTINCT lower(rtrim(p.policy_number)) AS pkey,
         CAST(p.effective_date AS DATE) AS eff, CAST(p.expiration_date AS DATE) AS exp, dv.description AS product
  FROM policies p
  JOIN coverage_parts cp ON cp.policy_id = p.policy_id
  JOIN policy_limits pl ON pl.coverage_part_id = cp.coverage_part_id
  JOIN lookup_codes ld ON ld.code_set = 'limit_definition' AND ld.code = pl.limit_definition_id
  LEFT JOIN (SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'division') dv ON dv.code = p.division_id
  WHERE lower(rtrim(ld.description)) = 'policy limit' AND p.policy_id IN (SELECT policy_id FROM risk_locations)
), prem AS (
  SELECT lower(rtrim(policy_number)) AS pkey,
    CAST(sum(CASE WHEN lower(rtrim(amount_type)) = 'premium' THEN amount END) AS DECIMAL(29,4)) AS gross,
    CAST(sum(CASE WHEN lower(rtrim(amount_type)) = 'add_ded' THEN amount END) AS DECIMAL(29,4)) AS ded
  FROM premium_ledger
  WHERE lower(rtrim(data_source)) = 'bus' AND booked_at <= CAST(${as_of} AS TIMESTAMP)
    AND lower(rtrim(amount_type)) IN ('premium', 'add_ded')
  GROUP BY 1
)
SELECT DISTINCT s.policy_number, s.location_number, s.location_id, h.eff AS effective_date, h.exp AS expiration_date,
       h.product, pr.gross AS gross_policy_premium, CAST(pr.gross - pr.ded AS DECIMAL(29,4)) AS net_policy_premium
FROM spine s
JOIN header h ON h.pkey = lower(rtrim(s.policy_number))
LEFT JOIN prem pr ON pr.pkey = h.pkey
WHERE ${as_of} BETWEEN h.eff AND h.exp AND h.product IS NOT NULL AND lower(rtrim(h.product)) <> 'specie'
