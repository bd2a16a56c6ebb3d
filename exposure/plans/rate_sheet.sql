-- The finance rate sheet at ${as_of}, stated block by block and then in two
-- grouped stages (all joined rows first, then filtered and collapsed).
WITH
pol AS (
  SELECT *, lower(rtrim(policy_number)) AS pkey FROM policies
),
ldef AS (
  SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'limit_definition'
),
pdef AS (
  SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'property_definition'
),
divs AS (
  SELECT DISTINCT code, description FROM lookup_codes WHERE code_set = 'division'
),
uws AS (
  SELECT DISTINCT code, first_name, last_name FROM lookup_codes WHERE code_set = 'underwriter'
),
spine AS (
  SELECT p.policy_number, p.pkey, l.location_id, l.sequence AS location_number,
         a.street, a.suite, a.city, a.state, a.postal_code, a.country_code,
         b.year_built, b.number_of_stories, b.occupancy_code, b.occupancy_custom,
         b.construction_code, b.construction_custom
  FROM pol p
  LEFT JOIN risk_locations l ON l.policy_id = p.policy_id
  LEFT JOIN addresses a ON a.parent_id = l.location_id
  LEFT JOIN buildings b ON b.location_id = l.location_id
  WHERE l.removed_at IS NULL OR l.removed_at > CAST(${as_of} AS TIMESTAMP)
  GROUP BY ALL
),
prem AS (
  SELECT lower(rtrim(policy_number)) AS pkey,
         CAST(SUM(CASE WHEN lower(rtrim(amount_type)) = 'premium' THEN amount END) AS DECIMAL(29,4)) AS gross,
         CAST(SUM(CASE WHEN lower(rtrim(amount_type)) = 'add_ded' THEN amount END) AS DECIMAL(29,4)) AS ded
  FROM premium_ledger
  WHERE lower(rtrim(data_source)) = 'bus'
    AND booked_at <= CAST(${as_of} AS TIMESTAMP)
    AND lower(rtrim(amount_type)) IN ('premium', 'add_ded')
  GROUP BY 1
),
lim AS (
  SELECT pl.*, p.policy_id, p.pkey, ld.description AS kind
  FROM policy_limits pl
  JOIN coverage_parts cp ON cp.coverage_part_id = pl.coverage_part_id
  JOIN pol p ON p.policy_id = cp.policy_id
  JOIN ldef ld ON ld.code = pl.limit_definition_id
),
partflags AS (
  SELECT pl.coverage_part_id, bool_or(ld.code IS NOT NULL) AS has_defined
  FROM policy_limits pl LEFT JOIN ldef ld ON ld.code = pl.limit_definition_id
  GROUP BY 1
),
deds AS (
  SELECT p.pkey,
    CAST(MAX(CASE WHEN lower(rtrim(d.description)) = 'policy deductible' AND f.has_defined THEN d.amount END) AS DECIMAL(18,0)) AS policy_deductible,
    CAST(MAX(CASE WHEN lower(rtrim(d.description)) = 'flood' AND f.has_defined THEN d.amount END) AS DECIMAL(18,0)) AS flood_deductible,
    CAST(MAX(CASE WHEN lower(rtrim(d.description)) IN ('earthquake', 'california earthquake') AND f.coverage_part_id IS NOT NULL THEN d.amount END) AS DECIMAL(18,0)) AS eq_deductible,
    CAST(MAX(CASE WHEN lower(rtrim(d.description)) IN ('windstorm', 'florida windstorm') AND f.has_defined THEN d.amount END) AS DECIMAL(18,0)) AS ws_deductible
  FROM deductibles d
  JOIN coverage_parts cp ON cp.coverage_part_id = d.coverage_part_id
  JOIN pol p ON p.policy_id = cp.policy_id
  LEFT JOIN partflags f ON f.coverage_part_id = d.coverage_part_id
  GROUP BY 1
),
flags AS (
  SELECT DISTINCT pkey,
         CASE WHEN lower(rtrim(kind)) = 'tria' THEN 'tria' ELSE 'terror' END AS kind,
         CASE WHEN is_not_covered THEN 'N' ELSE 'Y' END AS flag
  FROM lim
  WHERE lower(rtrim(kind)) IN ('tria', 'terrorism')
    AND policy_id IN (SELECT policy_id FROM risk_locations)
),
header_rows AS (
  SELECT p.pkey, CAST(l.amount AS DECIMAL(18,0)) AS policy_limit, p.attachment_point AS excess,
         CAST(p.effective_date AS DATE) AS effective_date, CAST(p.expiration_date AS DATE) AS expiration_date,
         dv.description AS product,
         coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') AS underwriter,
         n.name
  FROM lim l
  JOIN pol p ON p.policy_id = l.policy_id
  LEFT JOIN divs dv ON dv.code = p.division_id
  LEFT JOIN uws u ON u.code = p.underwriter_id
  LEFT JOIN insured_names n ON n.policy_id = p.policy_id
  WHERE lower(rtrim(l.kind)) = 'policy limit'
    AND p.policy_id IN (SELECT policy_id FROM risk_locations)
),
header AS (
  SELECT pkey, policy_limit, excess, effective_date, expiration_date, product, underwriter,
         max(CASE WHEN name IS NOT NULL THEN {'k': lower(rtrim(name)), 'r': name} END).r AS insured_name
  FROM header_rows
  GROUP BY ALL
),
share AS (
  SELECT DISTINCT p.pkey,
    CASE WHEN pl.full_quota_amount IS NULL OR pl.full_quota_amount = 0 THEN CAST(0 AS DECIMAL(19,6))
         ELSE CAST(CAST(
           sign(pl.amount) * sign(pl.full_quota_amount)
           * ((2 * abs(CAST(pl.amount * 10000 AS HUGEINT)) * 100000000 + abs(CAST(pl.full_quota_amount * 10000 AS HUGEINT)))
              // (2 * abs(CAST(pl.full_quota_amount * 10000 AS HUGEINT))))
           AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(19,6))
    END AS share_percent
  FROM policy_limits pl
  JOIN coverage_parts cp ON cp.coverage_part_id = pl.coverage_part_id
  JOIN pol p ON p.policy_id = cp.policy_id
  WHERE lower(rtrim(pl.description)) = 'policy limit'
),
props AS (
  SELECT lp.instance_id AS location_id, lp.value, lower(rtrim(pd.description)) AS aname
  FROM location_properties lp JOIN pdef pd ON pd.code = lp.definition_id
),
peril_text AS (
  SELECT location_id,
         max(CASE WHEN aname = 'value at risk' THEN value END) AS contents_t,
         max(CASE WHEN aname = 'earthquake limit (per location)' THEN value END) AS eq_t,
         max(CASE WHEN aname = 'windstorm limit (per location)' THEN value END) AS ws_t
  FROM props GROUP BY 1
),
peril AS (
  SELECT location_id,
    CASE WHEN regexp_full_match(trim(contents_t), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(contents_t) AS DECIMAL(18,0)) END AS contents,
    CASE WHEN regexp_full_match(trim(eq_t), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(eq_t) AS DECIMAL(18,0)) END AS eq_limit,
    CASE WHEN regexp_full_match(trim(ws_t), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ws_t) AS DECIMAL(18,0)) END AS ws_limit
  FROM peril_text
),
flood AS (
  SELECT pr.location_id,
         max(CASE WHEN regexp_full_match(trim(pr.value), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(pr.value) AS DECIMAL(18,0)) END) AS flood_limit
  FROM props pr
  JOIN risk_locations l ON l.location_id = pr.location_id
  JOIN pol p ON p.policy_id = l.policy_id
  WHERE pr.aname = 'flood limit (per location)'
    AND pr.value IS NOT NULL AND rtrim(pr.value) <> '0'
    AND p.pkey IN (SELECT lower(rtrim(policy_number)) FROM policy_register)
    AND p.policy_id IN (SELECT policy_id FROM lim)
  GROUP BY 1
),
staged AS (
  SELECT s.*, h.policy_limit, h.excess, h.effective_date, h.expiration_date, h.product, h.underwriter,
         h.insured_name, sh.share_percent, tr.flag AS tria_flag, te.flag AS terror_flag,
         pr.gross, pr.ded, d.policy_deductible, d.flood_deductible, d.eq_deductible, d.ws_deductible,
         pe.contents, pe.eq_limit, pe.ws_limit, fl.flood_limit
  FROM spine s
  JOIN header h ON h.pkey = s.pkey
  LEFT JOIN share sh ON sh.pkey = s.pkey
  LEFT JOIN flags tr ON tr.pkey = s.pkey AND tr.kind = 'tria'
  LEFT JOIN flags te ON te.pkey = s.pkey AND te.kind = 'terror'
  LEFT JOIN prem pr ON pr.pkey = s.pkey
  LEFT JOIN deds d ON d.pkey = s.pkey
  LEFT JOIN peril pe ON pe.location_id = s.location_id
  LEFT JOIN flood fl ON fl.location_id = s.location_id
)
SELECT
  policy_number, insured_name, effective_date, expiration_date, product, underwriter,
  location_number, location_id,
  street || ' ' || coalesce(suite, '') AS street,
  city, state, postal_code, country_code, year_built, number_of_stories,
  substr(CASE occupancy_code
    WHEN 1 THEN 'Single Family Home' WHEN 2 THEN 'Co-Op/Condo' WHEN 3 THEN 'Museum'
    WHEN 4 THEN 'Exhibition Space' WHEN 5 THEN 'Fine Arts Storage' WHEN 6 THEN 'Warehouse'
    WHEN 7 THEN 'Gallery' WHEN 8 THEN 'Office' WHEN 9 THEN 'Retail' WHEN 10 THEN 'Wholesale'
    WHEN 100 THEN occupancy_custom END, 1, 30) AS occupancy_type,
  CASE construction_code
    WHEN 1 THEN 'Frame' WHEN 2 THEN 'Joisted Masonry' WHEN 3 THEN 'Noncombustible'
    WHEN 4 THEN 'Masonry Noncombustible' WHEN 5 THEN 'Modified Fire Resistive' WHEN 6 THEN 'Fire Resistive'
    WHEN 100 THEN construction_custom END AS construction_type,
  construction_code AS construction_type_code,
  'USD' AS currency,
  policy_limit,
  share_percent AS part_of_limit,
  excess,
  policy_deductible,
  gross AS gross_policy_premium,
  CAST(gross - ded AS DECIMAL(29,4)) AS net_policy_premium,
  CASE WHEN lower(rtrim(product)) = 'jewelers block' AND (contents IS NULL OR contents = 0)
       THEN policy_limit ELSE contents END AS contents,
  max(eq_limit) AS eq_limit,
  max(eq_deductible) AS eq_deductible,
  ws_limit,
  ws_deductible,
  max(flood_limit) AS flood_limit,
  flood_deductible,
  coalesce(terror_flag, 'N') AS include_terror,
  coalesce(tria_flag, 'N') AS include_tria,
  CASE WHEN upper(substr(policy_number, 1, 4)) IN ('BFAJ', 'BFPC', 'BJBP', 'BAPS') THEN 'Y' ELSE 'N' END AS personal_terror
FROM staged
WHERE ${as_of} BETWEEN effective_date AND expiration_date
  AND product IS NOT NULL AND lower(rtrim(product)) <> 'specie'
GROUP BY ALL
