-- In-force rated policies whose every location is removed by the cutoff.
WITH sites AS (
  SELECT policy_id, count(*) AS locations,
         count(CASE WHEN removed_at IS NULL OR removed_at > CAST(${as_of} AS TIMESTAMP) THEN 1 END) AS active,
         max(removed_at) AS last_removed_at
  FROM risk_locations GROUP BY 1
)
SELECT p.policy_id, p.policy_number, dv.description AS product, s.locations, s.last_removed_at
FROM policies p
JOIN sites s ON s.policy_id = p.policy_id AND s.active = 0
LEFT JOIN (SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'division') dv ON dv.code = p.division_id
WHERE ${as_of} BETWEEN CAST(p.effective_date AS DATE) AND CAST(p.expiration_date AS DATE)
  AND dv.description IS NOT NULL AND lower(rtrim(dv.description)) <> 'specie'
