-- Every policy limit with an existing part, policy and defined kind of limit.
SELECT pl.policy_limit_id, p.policy_id, lower(rtrim(p.policy_number)) AS policy_key, pl.coverage_part_id,
       ld.description AS limit_kind, pl.amount, pl.full_quota_amount, pl.description, pl.is_not_covered
FROM policy_limits pl
JOIN coverage_parts cp ON cp.coverage_part_id = pl.coverage_part_id
JOIN policies p ON p.policy_id = cp.policy_id
JOIN (SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'limit_definition') ld
  ON ld.code = pl.limit_definition_id
