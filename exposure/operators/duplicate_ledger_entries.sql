-- Ledger rows identical in all columns, with their copies.
SELECT policy_number, booked_at, loaded_at, data_source, amount_type, amount, count(*) AS copies
FROM premium_ledger GROUP BY ALL HAVING count(*) > 1
