-- Policies, locations and contents per street address over the whole sheet.
WITH l AS (
  SELECT location_id, lower(rtrim(policy_number)) AS k, contents FROM ${sheet} s WHERE location_id IS NOT NULL
), a AS (
  SELECT DISTINCT parent_id, regexp_replace(trim(lower(street)), ' +', ' ', 'g') AS street, regexp_replace(trim(lower(city)), ' +', ' ', 'g') AS city,
    regexp_replace(regexp_replace(trim(lower(postal_code)), ' +', ' ', 'g'), '^([0-9]{5})-[0-9]{4}$$', '\1') AS postal_code,
    regexp_replace(trim(lower(country_code)), ' +', ' ', 'g') AS country_code
  FROM addresses WHERE trim(street) <> ''
), n AS (
  SELECT street, city, postal_code, country_code, count(DISTINCT k) AS policies FROM a JOIN l ON location_id = parent_id GROUP BY ALL
), c AS (
  SELECT street, city, postal_code, country_code, count(*) AS locations, CAST(sum(contents) AS DECIMAL(28,0)) AS total_contents
  FROM a JOIN (SELECT location_id, max(contents) AS contents FROM l GROUP BY 1) m ON location_id = parent_id GROUP BY ALL
)
SELECT n.*, c.locations, c.total_contents FROM n JOIN c
ON n.street = c.street AND n.city IS NOT DISTINCT FROM c.city AND n.postal_code IS NOT DISTINCT FROM c.postal_code
  AND n.country_code IS NOT DISTINCT FROM c.country_code
