-- Deductible labels outside the sheet's labels, with rows, parts and total amount.
SELECT lower(rtrim(description)) AS label, count(*) AS deductibles,
       count(DISTINCT coverage_part_id) AS coverage_parts, CAST(sum(amount) AS DECIMAL(29,4)) AS total_amount
FROM deductibles
WHERE description IS NULL
   OR lower(rtrim(description)) NOT IN ('policy deductible', 'flood', 'earthquake', 'california earthquake',
                                        'windstorm', 'florida windstorm')
GROUP BY 1
