-- Load report per extract: rows read, kept (never-null columns filled), rejected, repeated.
SELECT 'policies' AS table_name, count(*) AS rows_read,
       count(CASE WHEN policy_id IS NOT NULL AND policy_number IS NOT NULL THEN 1 END) AS rows_written,
       count(CASE WHEN policy_id IS NULL OR policy_number IS NULL THEN 1 END) AS rows_rejected,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM policies)) AS repeated_rows
FROM policies
UNION ALL
SELECT 'risk_locations', count(*),
       count(CASE WHEN location_id IS NOT NULL AND policy_id IS NOT NULL THEN 1 END),
       count(CASE WHEN location_id IS NULL OR policy_id IS NULL THEN 1 END),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM risk_locations))
FROM risk_locations
UNION ALL
SELECT 'addresses', count(*), count(parent_id), count(*) - count(parent_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM addresses))
FROM addresses
UNION ALL
SELECT 'buildings', count(*), count(location_id), count(*) - count(location_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM buildings))
FROM buildings
UNION ALL
SELECT 'location_properties', count(*),
       count(CASE WHEN definition_id IS NOT NULL AND instance_id IS NOT NULL THEN 1 END),
       count(CASE WHEN definition_id IS NULL OR instance_id IS NULL THEN 1 END),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM location_properties))
FROM location_properties
UNION ALL
SELECT 'lookup_codes', count(*),
       count(CASE WHEN code IS NOT NULL AND code_set IS NOT NULL THEN 1 END),
       count(CASE WHEN code IS NULL OR code_set IS NULL THEN 1 END),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lookup_codes))
FROM lookup_codes
UNION ALL
SELECT 'coverage_parts', count(*),
       count(CASE WHEN coverage_part_id IS NOT NULL AND policy_id IS NOT NULL THEN 1 END),
       count(CASE WHEN coverage_part_id IS NULL OR policy_id IS NULL THEN 1 END),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM coverage_parts))
FROM coverage_parts
UNION ALL
SELECT 'policy_limits', count(*),
       count(CASE WHEN coverage_part_id IS NOT NULL AND limit_definition_id IS NOT NULL AND policy_limit_id IS NOT NULL THEN 1 END),
       count(CASE WHEN coverage_part_id IS NULL OR limit_definition_id IS NULL OR policy_limit_id IS NULL THEN 1 END),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM policy_limits))
FROM policy_limits
UNION ALL
SELECT 'deductibles', count(*),
       count(CASE WHEN coverage_part_id IS NOT NULL AND deductible_id IS NOT NULL THEN 1 END),
       count(CASE WHEN coverage_part_id IS NULL OR deductible_id IS NULL THEN 1 END),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deductibles))
FROM deductibles
UNION ALL
SELECT 'insured_names', count(*),
       count(CASE WHEN policy_id IS NOT NULL AND policy_insured_id IS NOT NULL THEN 1 END),
       count(CASE WHEN policy_id IS NULL OR policy_insured_id IS NULL THEN 1 END),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM insured_names))
FROM insured_names
