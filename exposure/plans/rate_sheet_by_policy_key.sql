-- The sheet's rows of its first policy number.
WITH s AS (SELECT * FROM ${sheet} x)
SELECT * FROM s WHERE lower(rtrim(policy_number)) = (SELECT min(lower(rtrim(policy_number))) FROM s)
