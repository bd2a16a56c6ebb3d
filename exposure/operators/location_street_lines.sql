-- One street line per address row.
SELECT parent_id, street || ' ' || coalesce(suite, '') AS street_line FROM addresses
