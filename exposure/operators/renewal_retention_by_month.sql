-- Expiring policies per month and product, with those renewed under the same number.
WITH p AS (
  SELECT policy_id, lower(rtrim(policy_number)) AS k, division_id, CAST(effective_date AS DATE) AS s, CAST(expiration_date AS DATE) AS e
  FROM policies WHERE CAST(effective_date AS DATE) <= CAST(expiration_date AS DATE)
), d AS (
  SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'division'
)
SELECT CAST(date_trunc('month', p.e) AS DATE) AS month, d.description AS product, count(*) AS expiring,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p q WHERE q.k = p.k AND q.s > p.s AND q.e > p.e)) AS renewed,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p q WHERE q.k = p.k AND q.s > p.s AND q.e > p.e AND q.s <= p.e + 1)) AS renewed_without_gap
FROM p LEFT JOIN d ON d.code = p.division_id GROUP BY 1, 2
