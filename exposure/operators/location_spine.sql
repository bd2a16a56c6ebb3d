-- Policies with their active locations, addresses and buildings, distinct.
SELECT DISTINCT p.policy_number, l.location_id, l.sequence AS location_number,
       a.street, a.suite, a.city, a.state, a.postal_code, a.country_code,
       b.year_built, b.number_of_stories, b.occupancy_code, b.occupancy_custom,
       b.construction_code, b.construction_custom
FROM policies p
LEFT JOIN risk_locations l ON l.policy_id = p.policy_id
LEFT JOIN addresses a ON a.parent_id = l.location_id
LEFT JOIN buildings b ON b.location_id = l.location_id
WHERE l.removed_at IS NULL OR l.removed_at > CAST(${as_of} AS TIMESTAMP)
