-- Ledger premium and deductions by the first reason that keeps an entry off the sheet.
WITH sheet AS (
  SELECT DISTINCT lower(rtrim(policy_number)) AS k FROM ${sheet} s
), h AS (
  SELECT policy_key, coalesce(bool_or(${as_of} BETWEEN effective_date AND expiration_date), false) AS in_force,
    coalesce(bool_or(${as_of} BETWEEN effective_date AND expiration_date AND lower(rtrim(product)) <> 'specie'), false) AS rated
  FROM (${policy_header}) x GROUP BY 1
), e AS (
  SELECT lower(rtrim(policy_number)) AS k, lower(rtrim(data_source)) AS source, lower(rtrim(amount_type)) AS kind, booked_at, amount
  FROM premium_ledger WHERE lower(rtrim(amount_type)) IN ('premium', 'add_ded')
)
SELECT CASE
    WHEN source IS NULL OR source <> 'bus' THEN 'other_source'
    WHEN booked_at > CAST(${as_of} AS TIMESTAMP) THEN 'after_cutoff'
    WHEN k IN (SELECT k FROM sheet) THEN 'on_sheet'
    WHEN k NOT IN (SELECT lower(rtrim(policy_number)) FROM policies) THEN 'no_policy'
    WHEN h.policy_key IS NULL THEN 'no_header'
    WHEN NOT in_force THEN 'not_in_force'
    WHEN NOT rated THEN 'not_rated'
    ELSE 'locations_removed' END AS status,
  count(*) AS entries, count(DISTINCT k) AS policies,
  CAST(sum(amount) FILTER (WHERE kind = 'premium') AS DECIMAL(29,4)) AS gross_premium,
  CAST(sum(amount) FILTER (WHERE kind = 'add_ded') AS DECIMAL(29,4)) AS premium_deductions
FROM e LEFT JOIN h ON h.policy_key = e.k GROUP BY 1
