-- Gross and net premium of in-force business per product.
WITH header AS (
  SELECT DISTINCT dv.description AS product, lower(rtrim(p.policy_number)) AS pkey
  FROM policies p
  JOIN coverage_parts cp ON cp.policy_id = p.policy_id
  JOIN policy_limits pl ON pl.coverage_part_id = cp.coverage_part_id
  JOIN lookup_codes ld ON ld.code_set = 'limit_definition' AND ld.code = pl.limit_definition_id
  JOIN (SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'division') dv ON dv.code = p.division_id
  WHERE lower(rtrim(ld.description)) = 'policy limit' AND p.policy_id IN (SELECT policy_id FROM risk_locations)
    AND dv.description IS NOT NULL
    AND ${as_of} BETWEEN CAST(p.effective_date AS DATE) AND CAST(p.expiration_date AS DATE)
), prem AS (
  SELECT lower(rtrim(policy_number)) AS pkey,
    sum(CASE WHEN lower(rtrim(amount_type)) = 'premium' THEN amount END) AS gross,
    sum(CASE WHEN lower(rtrim(amount_type)) = 'add_ded' THEN amount END) AS ded
  FROM premium_ledger
  WHERE lower(rtrim(data_source)) = 'bus' AND booked_at <= CAST(${as_of} AS TIMESTAMP)
    AND lower(rtrim(amount_type)) IN ('premium', 'add_ded')
  GROUP BY 1
)
SELECT h.product, count(*) AS policies, CAST(sum(pr.gross) AS DECIMAL(29,4)) AS gross_premium,
       CAST(sum(pr.gross - pr.ded) AS DECIMAL(29,4)) AS net_premium
FROM header h LEFT JOIN prem pr ON pr.pkey = h.pkey
GROUP BY 1
