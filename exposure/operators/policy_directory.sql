-- One line per policy with product, underwriter, chosen insured name and name count.
SELECT p.policy_id, p.policy_number, dv.description AS product,
       coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') AS underwriter,
       (SELECT max(CASE WHEN n.name IS NOT NULL THEN {'k': lower(rtrim(n.name)), 'r': n.name} END).r
          FROM insured_names n WHERE n.policy_id = p.policy_id) AS insured_name,
       (SELECT count(*) FROM insured_names n WHERE n.policy_id = p.policy_id) AS name_count
FROM policies p
LEFT JOIN (SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'division') dv ON dv.code = p.division_id
LEFT JOIN (SELECT DISTINCT code, first_name, last_name FROM lookup_codes WHERE code_set = 'underwriter') u ON u.code = p.underwriter_id
