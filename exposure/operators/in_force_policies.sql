-- Policies whose date-only term contains the valuation date.
SELECT p.policy_id, p.policy_number, lower(rtrim(p.policy_number)) AS policy_key,
       CAST(p.effective_date AS DATE) AS effective_date, CAST(p.expiration_date AS DATE) AS expiration_date,
       dv.description AS product,
       dv.description IS NOT NULL AND lower(rtrim(dv.description)) <> 'specie' AS rated
FROM policies p
LEFT JOIN (SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'division') dv ON dv.code = p.division_id
WHERE ${as_of} BETWEEN CAST(p.effective_date AS DATE) AND CAST(p.expiration_date AS DATE)
