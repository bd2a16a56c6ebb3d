-- Child rows whose reference finds no parent, per reference.
WITH pk AS (SELECT DISTINCT lower(rtrim(policy_number)) AS k FROM policies),
refs AS (
  SELECT 'risk_locations.policy_id' AS reference, policy_id IS NULL AS is_null,
         policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policies) AS orphan FROM risk_locations
  UNION ALL SELECT 'coverage_parts.policy_id', policy_id IS NULL,
         policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policies) FROM coverage_parts
  UNION ALL SELECT 'insured_names.policy_id', policy_id IS NULL,
         policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policies) FROM insured_names
  UNION ALL SELECT 'addresses.parent_id', parent_id IS NULL,
         parent_id IS NOT NULL AND parent_id NOT IN (SELECT location_id FROM risk_locations) FROM addresses
  UNION ALL SELECT 'buildings.location_id', location_id IS NULL,
         location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM risk_locations) FROM buildings
  UNION ALL SELECT 'location_properties.instance_id', instance_id IS NULL,
         instance_id IS NOT NULL AND instance_id NOT IN (SELECT location_id FROM risk_locations) FROM location_properties
  UNION ALL SELECT 'policy_limits.coverage_part_id', coverage_part_id IS NULL,
         coverage_part_id IS NOT NULL AND coverage_part_id NOT IN (SELECT coverage_part_id FROM coverage_parts) FROM policy_limits
  UNION ALL SELECT 'deductibles.coverage_part_id', coverage_part_id IS NULL,
         coverage_part_id IS NOT NULL AND coverage_part_id NOT IN (SELECT coverage_part_id FROM coverage_parts) FROM deductibles
  UNION ALL SELECT 'policies.division_id', division_id IS NULL,
         division_id IS NOT NULL AND division_id NOT IN (SELECT code FROM lookup_codes WHERE code_set = 'division') FROM policies
  UNION ALL SELECT 'policies.underwriter_id', underwriter_id IS NULL,
         underwriter_id IS NOT NULL AND underwriter_id NOT IN (SELECT code FROM lookup_codes WHERE code_set = 'underwriter') FROM policies
  UNION ALL SELECT 'location_properties.definition_id', definition_id IS NULL,
         definition_id IS NOT NULL AND definition_id NOT IN (SELECT code FROM lookup_codes WHERE code_set = 'property_definition') FROM location_properties
  UNION ALL SELECT 'policy_limits.limit_definition_id', limit_definition_id IS NULL,
         limit_definition_id IS NOT NULL AND limit_definition_id NOT IN (SELECT code FROM lookup_codes WHERE code_set = 'limit_definition') FROM policy_limits
  UNION ALL SELECT 'premium_ledger.policy_number', policy_number IS NULL,
         policy_number IS NOT NULL AND lower(rtrim(policy_number)) NOT IN (SELECT k FROM pk) FROM premium_ledger
  UNION ALL SELECT 'policy_register.policy_number', policy_number IS NULL,
         policy_number IS NOT NULL AND lower(rtrim(policy_number)) NOT IN (SELECT k FROM pk) FROM policy_register
)
SELECT reference, count(CASE WHEN orphan THEN 1 END) AS orphan_rows, count(CASE WHEN is_null THEN 1 END) AS null_rows
FROM refs GROUP BY 1
