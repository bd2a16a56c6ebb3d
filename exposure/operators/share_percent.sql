-- Distinct shares of 'Policy Limit' layers per policy key, exact to six decimals (halves away from zero).
SELECT DISTINCT lower(rtrim(p.policy_number)) AS policy_key,
  CASE WHEN pl.full_quota_amount IS NULL OR pl.full_quota_amount = 0 THEN CAST(0 AS DECIMAL(19,6))
       ELSE CAST(CAST(
         sign(pl.amount) * sign(pl.full_quota_amount)
         * ((2 * abs(CAST(pl.amount * 10000 AS HUGEINT)) * 100000000 + abs(CAST(pl.full_quota_amount * 10000 AS HUGEINT)))
            // (2 * abs(CAST(pl.full_quota_amount * 10000 AS HUGEINT))))
         AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(19,6))
  END AS share_percent
FROM policy_limits pl
JOIN coverage_parts cp ON cp.coverage_part_id = pl.coverage_part_id
JOIN policies p ON p.policy_id = cp.policy_id
WHERE lower(rtrim(pl.description)) = 'policy limit'
