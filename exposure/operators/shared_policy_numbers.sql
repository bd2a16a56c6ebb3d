-- Policy keys held by two or more policies.
SELECT lower(rtrim(policy_number)) AS policy_key, count(DISTINCT policy_id) AS policies,
       count(DISTINCT policy_number) AS spellings,
       min(CAST(effective_date AS DATE)) AS first_effective, max(CAST(expiration_date AS DATE)) AS last_expiration
FROM policies GROUP BY 1 HAVING count(DISTINCT policy_id) > 1
