-- Locations per policy, all and active at the valuation date.
SELECT p.policy_id, p.policy_number, count(l.location_id) AS locations,
  count(CASE WHEN l.location_id IS NOT NULL AND (l.removed_at IS NULL OR l.removed_at > CAST(${as_of} AS TIMESTAMP)) THEN 1 END) AS active_locations
FROM policies p LEFT JOIN risk_locations l ON l.policy_id = p.policy_id
GROUP BY 1, 2
