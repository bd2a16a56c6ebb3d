-- Ledger rows with normalized key, source, type and booking month.
SELECT policy_number, lower(rtrim(policy_number)) AS policy_key, booked_at, loaded_at,
       lower(rtrim(data_source)) AS source, lower(rtrim(amount_type)) AS type, amount,
       CAST(date_trunc('month', booked_at) AS DATE) AS booking_month
FROM premium_ledger
