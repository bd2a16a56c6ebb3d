-- Each policy with its personal-lines terrorism flag.
SELECT policy_id, policy_number,
  CASE WHEN upper(substr(policy_number, 1, 4)) IN ('BFAJ', 'BFPC', 'BJBP', 'BAPS') THEN 'Y' ELSE 'N' END AS personal_terror
FROM policies
