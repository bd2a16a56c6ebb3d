-- In-force policies and active locations per product at every month start of a range.
WITH months AS (
  SELECT CAST(unnest(generate_series(CAST(${first_month} AS TIMESTAMP), CAST(${last_month} AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS as_of
), pm AS (
  SELECT m.as_of, p.policy_id, dv.description AS product
  FROM months m
  JOIN policies p ON m.as_of BETWEEN CAST(p.effective_date AS DATE) AND CAST(p.expiration_date AS DATE)
  LEFT JOIN (SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'division') dv ON dv.code = p.division_id
)
SELECT pm.as_of, pm.product, count(DISTINCT pm.policy_id) AS policies,
  count(CASE WHEN l.location_id IS NOT NULL AND (l.removed_at IS NULL OR l.removed_at > CAST(pm.as_of AS TIMESTAMP)) THEN 1 END) AS locations
FROM pm LEFT JOIN risk_locations l ON l.policy_id = pm.policy_id
GROUP BY 1, 2
