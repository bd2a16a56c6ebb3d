-- Ledger totals per booking month, trimmed lower-case source and amount type.
SELECT CAST(date_trunc('month', booked_at) AS DATE) AS booking_month,
       lower(trim(data_source)) AS source, lower(trim(amount_type)) AS amount_type,
       count(*) AS entries, CAST(sum(amount) AS DECIMAL(29,4)) AS total_amount
FROM premium_ledger GROUP BY 1, 2, 3
