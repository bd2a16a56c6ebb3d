-- Removals per month, and how many exactly at the month start.
SELECT CAST(date_trunc('month', removed_at) AS DATE) AS month, count(*) AS removals,
       count(CASE WHEN removed_at = date_trunc('month', removed_at) THEN 1 END) AS at_month_start
FROM risk_locations WHERE removed_at IS NOT NULL GROUP BY 1
