-- Final premium totals per policy key after every load is merged.
WITH t AS (
  SELECT lower(rtrim(policy_number)) AS policy_key,
    CAST(sum(CASE WHEN lower(rtrim(amount_type)) = 'premium' THEN amount END) AS DECIMAL(29,4)) AS gross_premium,
    CAST(sum(CASE WHEN lower(rtrim(amount_type)) = 'add_ded' THEN amount END) AS DECIMAL(29,4)) AS premium_deductions,
    max(loaded_at) AS last_loaded_at
  FROM premium_ledger
  WHERE lower(rtrim(data_source)) = 'bus' AND lower(rtrim(amount_type)) IN ('premium', 'add_ded')
  GROUP BY 1
)
SELECT policy_key, gross_premium, premium_deductions,
       CAST(gross_premium - premium_deductions AS DECIMAL(29,4)) AS net_premium, last_loaded_at
FROM t
