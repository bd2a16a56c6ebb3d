-- Locations not removed at or before midnight of the valuation date.
SELECT location_id, policy_id, sequence AS location_number
FROM risk_locations
WHERE removed_at IS NULL OR removed_at > CAST(${as_of} AS TIMESTAMP)
