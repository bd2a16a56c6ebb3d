-- Amount attribute values that are not numbers, with their occurrences.
SELECT lp.instance_id, lp.definition_id, lp.value, count(*) AS occurrences
FROM location_properties lp
WHERE lp.definition_id IN (
    SELECT code FROM lookup_codes WHERE code_set = 'property_definition'
      AND lower(rtrim(description)) IN ('value at risk', 'earthquake limit (per location)',
                                        'windstorm limit (per location)', 'flood limit (per location)'))
  AND lp.value IS NOT NULL
  AND NOT regexp_full_match(trim(lp.value), '[+-]?[0-9]+(\.[0-9]+)?')
GROUP BY 1, 2, 3
