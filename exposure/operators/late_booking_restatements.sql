-- Premium each month-start run missed: booked by the run, loaded after it.
WITH runs AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(booked_at)),
                                     date_trunc('month', max(booked_at)) + INTERVAL 1 MONTH,
                                     INTERVAL 1 MONTH)) AS DATE) AS as_of
  FROM premium_ledger
), bus AS (
  SELECT lower(rtrim(policy_number)) AS policy_key, lower(rtrim(amount_type)) AS t, amount, booked_at, loaded_at
  FROM premium_ledger
  WHERE lower(rtrim(data_source)) = 'bus' AND lower(rtrim(amount_type)) IN ('premium', 'add_ded')
)
SELECT r.as_of, b.policy_key,
  CAST(sum(CASE WHEN t = 'premium' THEN amount END) AS DECIMAL(29,4)) AS missed_gross,
  CAST(sum(CASE WHEN t = 'add_ded' THEN amount END) AS DECIMAL(29,4)) AS missed_deductions,
  count(*) AS missed_entries
FROM runs r JOIN bus b
  ON b.booked_at <= CAST(r.as_of AS TIMESTAMP) AND b.loaded_at > CAST(r.as_of AS TIMESTAMP)
GROUP BY 1, 2
