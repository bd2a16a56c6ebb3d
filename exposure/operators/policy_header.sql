-- Distinct header lines per policy key with the chosen insured name.
WITH rows_ AS (
  SELECT lower(rtrim(p.policy_number)) AS policy_key, CAST(pl.amount AS DECIMAL(18,0)) AS policy_limit,
         p.attachment_point AS excess, CAST(p.effective_date AS DATE) AS effective_date,
         CAST(p.expiration_date AS DATE) AS expiration_date, dv.description AS product,
         coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') AS underwriter, n.name
  FROM policies p
  JOIN coverage_parts cp ON cp.policy_id = p.policy_id
  JOIN policy_limits pl ON pl.coverage_part_id = cp.coverage_part_id
  JOIN (SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'limit_definition') ld
    ON ld.code = pl.limit_definition_id
  LEFT JOIN (SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'division') dv ON dv.code = p.division_id
  LEFT JOIN (SELECT DISTINCT code, first_name, last_name FROM lookup_codes WHERE code_set = 'underwriter') u ON u.code = p.underwriter_id
  LEFT JOIN insured_names n ON n.policy_id = p.policy_id
  WHERE lower(rtrim(ld.description)) = 'policy limit'
    AND p.policy_id IN (SELECT policy_id FROM risk_locations)
)
SELECT policy_key, policy_limit, excess, effective_date, expiration_date, product, underwriter,
       max(CASE WHEN name IS NOT NULL THEN {'k': lower(rtrim(name)), 'r': name} END).r AS insured_name
FROM rows_
GROUP BY ALL
