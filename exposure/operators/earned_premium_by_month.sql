-- Booked premium by the month in which it is earned, day by day over the policy terms.
WITH p AS (
  SELECT lower(rtrim(policy_number)) AS k, policy_id, division_id, CAST(effective_date AS DATE) AS s, CAST(expiration_date AS DATE) AS e
  FROM policies WHERE CAST(effective_date AS DATE) <= CAST(expiration_date AS DATE)
), l AS (
  SELECT lower(rtrim(policy_number)) AS k, CAST(booked_at AS DATE) AS b, sum(amount) AS amount FROM premium_ledger
  WHERE lower(rtrim(data_source)) = 'bus' AND lower(rtrim(amount_type)) = 'premium' AND amount IS NOT NULL
    AND booked_at <= CAST(${as_of} AS TIMESTAMP) GROUP BY 1, 2
), owned AS (
  SELECT l.amount, division_id, s, e FROM l LEFT JOIN p ON p.k = l.k
  QUALIFY row_number() OVER (PARTITION BY l.k, b ORDER BY s > b, abs(b - s), policy_id) = 1
), t AS (
  SELECT division_id, s, e, CAST(sum(amount) AS DOUBLE) AS total FROM owned GROUP BY ALL
), parts AS (
  SELECT division_id, CAST(date_trunc('month', unnest(generate_series(s, e, INTERVAL 1 DAY))) AS DATE) AS month, total / (e - s + 1) AS part
  FROM t WHERE s IS NOT NULL
  UNION ALL SELECT NULL, NULL, total FROM t WHERE s IS NULL
)
SELECT month, description AS product, sum(part) AS earned_premium
FROM parts LEFT JOIN (SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'division') c ON code = division_id
GROUP BY 1, 2
