-- Per policy key: listed in the register, and how many policies carry it.
SELECT lower(rtrim(policy_number)) AS policy_key,
  lower(rtrim(policy_number)) IN (SELECT lower(rtrim(policy_number)) FROM policy_register) AS in_register,
  count(*) AS policies
FROM policies GROUP BY 1, 2
