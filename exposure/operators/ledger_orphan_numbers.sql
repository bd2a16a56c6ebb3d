-- Ledger policy keys matching no policy key.
SELECT lower(rtrim(policy_number)) AS policy_key, count(*) AS entries, CAST(sum(amount) AS DECIMAL(29,4)) AS total_amount
FROM premium_ledger
WHERE lower(rtrim(policy_number)) NOT IN (SELECT lower(rtrim(policy_number)) FROM policies)
GROUP BY 1
