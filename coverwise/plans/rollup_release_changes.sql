-- Premises and gigabit premises per region postcode in both releases.
WITH a AS (
  SELECT postcode, count(*) AS premises, count(*) FILTER (WHERE CASE WHEN lower(trim(current_gigabit)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(current_gigabit)) IN ('false','f','no','n','0') THEN FALSE END) AS gigabit
  FROM uprn_release_2024 WHERE local_authority_district_ons_code IN ('E06000022', 'E06000023', 'E06000024', 'E06000025') GROUP BY postcode
), b AS (
  SELECT postcode, count(*) AS premises, count(*) FILTER (WHERE current_gigabit) AS gigabit
  FROM uprn_release_2025 WHERE local_authority_district_ons_code IN ('E06000022', 'E06000023', 'E06000024', 'E06000025') GROUP BY postcode
)
SELECT coalesce(a.postcode, b.postcode) AS postcode,
       coalesce(a.premises, 0)::BIGINT AS premises_2024, coalesce(a.gigabit, 0)::BIGINT AS gigabit_2024,
       coalesce(b.premises, 0)::BIGINT AS premises_2025, coalesce(b.gigabit, 0)::BIGINT AS gigabit_2025,
       (coalesce(b.gigabit, 0) - coalesce(a.gigabit, 0))::BIGINT AS gigabit_change
FROM a FULL OUTER JOIN b ON a.postcode = b.postcode
