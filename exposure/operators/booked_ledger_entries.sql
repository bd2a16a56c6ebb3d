-- Policy-system entries booked at or before midnight of the valuation date.
SELECT lower(rtrim(policy_number)) AS policy_key, booked_at, amount_type, amount
FROM premium_ledger
WHERE lower(rtrim(data_source)) = 'bus' AND booked_at <= CAST(${as_of} AS TIMESTAMP)
