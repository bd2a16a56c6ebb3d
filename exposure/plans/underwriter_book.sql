-- Each underwriter's in-force book: policy keys, active locations and gross premium.
WITH header AS (
  SELECT DISTINCT coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') AS underwriter,
         lower(rtrim(p.policy_number)) AS pkey
  FROM policies p
  JOIN coverage_parts cp ON cp.policy_id = p.policy_id
  JOIN policy_limits pl ON pl.coverage_part_id = cp.coverage_part_id
  JOIN lookup_codes ld ON ld.code_set = 'limit_definition' AND ld.code = pl.limit_definition_id
  LEFT JOIN (SELECT DISTINCT code, first_name, last_name FROM lookup_codes WHERE code_set = 'underwriter') u ON u.code = p.underwriter_id
  WHERE lower(rtrim(ld.description)) = 'policy limit' AND p.policy_id IN (SELECT policy_id FROM risk_locations)
    AND ${as_of} BETWEEN CAST(p.effective_date AS DATE) AND CAST(p.expiration_date AS DATE)
), prem AS (
  SELECT lower(rtrim(policy_number)) AS pkey,
    sum(CASE WHEN lower(rtrim(amount_type)) = 'premium' THEN amount END) AS gross
  FROM premium_ledger
  WHERE lower(rtrim(data_source)) = 'bus' AND booked_at <= CAST(${as_of} AS TIMESTAMP)
    AND lower(rtrim(amount_type)) IN ('premium', 'add_ded')
  GROUP BY 1
), sites AS (
  SELECT DISTINCT h.underwriter, l.location_id
  FROM header h
  JOIN policies p ON lower(rtrim(p.policy_number)) = h.pkey
  JOIN risk_locations l ON l.policy_id = p.policy_id
  WHERE l.removed_at IS NULL OR l.removed_at > CAST(${as_of} AS TIMESTAMP)
)
SELECT h.underwriter, count(*) AS policies,
       (SELECT count(*) FROM sites s WHERE s.underwriter = h.underwriter) AS locations,
       CAST(sum(pr.gross) AS DECIMAL(29,4)) AS gross_premium
FROM header h LEFT JOIN prem pr ON pr.pkey = h.pkey
GROUP BY 1
