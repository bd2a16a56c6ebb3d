-- Gross premium, deductions and net premium per policy key up to the cutoff.
WITH t AS (
  SELECT lower(rtrim(policy_number)) AS policy_key,
    CAST(sum(CASE WHEN lower(rtrim(amount_type)) = 'premium' THEN amount END) AS DECIMAL(29,4)) AS gross_premium,
    CAST(sum(CASE WHEN lower(rtrim(amount_type)) = 'add_ded' THEN amount END) AS DECIMAL(29,4)) AS premium_deductions
  FROM premium_ledger
  WHERE lower(rtrim(data_source)) = 'bus' AND booked_at <= CAST(${as_of} AS TIMESTAMP)
    AND lower(rtrim(amount_type)) IN ('premium', 'add_ded')
  GROUP BY 1
)
SELECT *, CAST(gross_premium - premium_deductions AS DECIMAL(29,4)) AS net_premium FROM t
