-- Attribute rows whose value is not null and not the bare text zero.
SELECT instance_id, definition_id, value FROM location_properties
WHERE value IS NOT NULL AND rtrim(value) <> '0'
