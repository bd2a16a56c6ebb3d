-- Attribute rows of located policies' locations, with the attribute name.
SELECT lp.instance_id AS location_id, l.policy_id, lp.definition_id, pd.description AS attribute_name, lp.value
FROM location_properties lp
JOIN (SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'property_definition') pd
  ON pd.code = lp.definition_id
JOIN risk_locations l ON l.location_id = lp.instance_id
WHERE l.policy_id IN (SELECT policy_id FROM policies)
