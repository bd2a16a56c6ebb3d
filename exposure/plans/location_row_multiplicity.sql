-- Policy and location pairs taking several sheet rows.
SELECT policy_number, location_id, count(*) AS sheet_rows
FROM ${sheet} s GROUP BY 1, 2 HAVING count(*) > 1
