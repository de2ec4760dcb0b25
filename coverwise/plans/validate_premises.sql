-- Rows of the 2025 premises release failing each rule.
WITH u AS (SELECT * FROM uprn_release_2025),
conflicting AS (
  SELECT uprn FROM (SELECT DISTINCT * FROM u) GROUP BY uprn HAVING count(*) > 1
), c AS (
  SELECT
    count(*) FILTER (WHERE postcode IS NULL OR NOT regexp_full_match(postcode, '[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}')) AS bad_postcode,
    count(*) FILTER (WHERE local_authority_district_ons_code NOT IN (SELECT ladcd FROM districts)) AS unknown_district,
    count(*) FILTER (WHERE subsidy_control_status IS NULL OR subsidy_control_status NOT IN
                     ('Gigabit Grey/Black', 'Gigabit Under Review', 'Gigabit White')) AS bad_status,
    count(*) FILTER (WHERE uprn IN (SELECT uprn FROM conflicting)) AS conflicting_uprn
  FROM u
), r AS (
  SELECT (SELECT count(*) FROM u) - (SELECT count(*) FROM (SELECT DISTINCT * FROM u)) AS repeat_row
)
SELECT 'bad_postcode' AS reason, bad_postcode::BIGINT AS rows FROM c
UNION ALL SELECT 'unknown_district', unknown_district::BIGINT FROM c
UNION ALL SELECT 'bad_status', bad_status::BIGINT FROM c
UNION ALL SELECT 'repeat_row', repeat_row::BIGINT FROM r
UNION ALL SELECT 'conflicting_uprn', conflicting_uprn::BIGINT FROM c
