-- Per policy: listed in the register, holding a defined limit, and both.
WITH f AS (
  SELECT p.policy_id,
    lower(rtrim(p.policy_number)) IN (SELECT lower(rtrim(policy_number)) FROM policy_register) AS in_register,
    p.policy_id IN (
      SELECT cp.policy_id FROM coverage_parts cp
      JOIN policy_limits pl ON pl.coverage_part_id = cp.coverage_part_id
      JOIN lookup_codes lc ON lc.code_set = 'limit_definition' AND lc.code = pl.limit_definition_id) AS has_defined_limit
  FROM policies p
)
SELECT policy_id, in_register, has_defined_limit, in_register AND has_defined_limit AS passes FROM f
