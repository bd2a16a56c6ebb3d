-- Policy and location pairs added, removed or changed between two sheets.
WITH b AS (SELECT DISTINCT * FROM ${sheet_before} s1),
     a AS (SELECT DISTINCT * FROM ${sheet_after} s2),
     kb AS (SELECT DISTINCT policy_number, location_id FROM b),
     ka AS (SELECT DISTINCT policy_number, location_id FROM a),
     only_b AS (SELECT * FROM b EXCEPT SELECT * FROM a),
     only_a AS (SELECT * FROM a EXCEPT SELECT * FROM b),
     changed AS (SELECT policy_number, location_id FROM only_b UNION SELECT policy_number, location_id FROM only_a)
SELECT policy_number, location_id, 'added' AS change FROM (SELECT * FROM ka EXCEPT SELECT * FROM kb)
UNION ALL
SELECT policy_number, location_id, 'removed' FROM (SELECT * FROM kb EXCEPT SELECT * FROM ka)
UNION ALL
SELECT policy_number, location_id, 'changed' FROM (
  SELECT * FROM changed INTERSECT SELECT * FROM kb INTERSECT SELECT * FROM ka)
