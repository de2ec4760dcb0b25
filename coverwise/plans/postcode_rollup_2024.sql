-- Postcode rollup of the 2024 premises release.
WITH r AS (
  SELECT * FROM uprn_release_2024 WHERE local_authority_district_ons_code IN ('E06000022', 'E06000023', 'E06000024', 'E06000025')
), g AS (
  SELECT postcode, local_authority_district_ons_code AS code,
         max(gis_final_coverage_date) AS max_date,
         min(gis_final_coverage_date) AS min_date,
         count(*) FILTER (WHERE (CASE WHEN lower(trim(current_gigabit)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(current_gigabit)) IN ('false','f','no','n','0') THEN FALSE END)) * 100.0 / nullif(count((CASE WHEN lower(trim(current_gigabit)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(current_gigabit)) IN ('false','f','no','n','0') THEN FALSE END)), 0) AS current_gigabit_prop,
         count(*) FILTER (WHERE (CASE WHEN lower(trim(current_gigabit)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(current_gigabit)) IN ('false','f','no','n','0') THEN FALSE END))::BIGINT AS current_gigabit_count,
         count(*) FILTER (WHERE (CASE WHEN lower(trim(future_gigabit)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(future_gigabit)) IN ('false','f','no','n','0') THEN FALSE END)) * 100.0 / nullif(count((CASE WHEN lower(trim(future_gigabit)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(future_gigabit)) IN ('false','f','no','n','0') THEN FALSE END)), 0) AS future_gigabit_prop,
         count(*) FILTER (WHERE (CASE WHEN lower(trim(future_gigabit)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(future_gigabit)) IN ('false','f','no','n','0') THEN FALSE END))::BIGINT AS future_gigabit_count,
         count(*) FILTER (WHERE (CASE WHEN lower(trim(bduk_gis)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(bduk_gis)) IN ('false','f','no','n','0') THEN FALSE END)) * 100.0 / nullif(count((CASE WHEN lower(trim(bduk_gis)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(bduk_gis)) IN ('false','f','no','n','0') THEN FALSE END)), 0) AS bduk_gis_prop,
         count(*) FILTER (WHERE (CASE WHEN lower(trim(bduk_gis)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(bduk_gis)) IN ('false','f','no','n','0') THEN FALSE END))::BIGINT AS bduk_gis_count,
         count(*) FILTER (WHERE (CASE WHEN lower(trim(bduk_vouchers)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(bduk_vouchers)) IN ('false','f','no','n','0') THEN FALSE END)) * 100.0 / nullif(count((CASE WHEN lower(trim(bduk_vouchers)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(bduk_vouchers)) IN ('false','f','no','n','0') THEN FALSE END)), 0) AS bduk_vouchers_prop,
         count(*) FILTER (WHERE (CASE WHEN lower(trim(bduk_vouchers)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(bduk_vouchers)) IN ('false','f','no','n','0') THEN FALSE END))::BIGINT AS bduk_vouchers_count,
         count(*) FILTER (WHERE (CASE WHEN lower(trim(bduk_hubs)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(bduk_hubs)) IN ('false','f','no','n','0') THEN FALSE END)) * 100.0 / nullif(count((CASE WHEN lower(trim(bduk_hubs)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(bduk_hubs)) IN ('false','f','no','n','0') THEN FALSE END)), 0) AS bduk_hubs_prop,
         count(*) FILTER (WHERE (CASE WHEN lower(trim(bduk_hubs)) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(trim(bduk_hubs)) IN ('false','f','no','n','0') THEN FALSE END))::BIGINT AS bduk_hubs_count,
         array_to_string(list_sort(list_distinct(list(supplier) FILTER (WHERE supplier IS NOT NULL))), chr(10)) AS suppliers,
         array_to_string(list_sort(list_distinct(list(contract_name) FILTER (WHERE contract_name IS NOT NULL))), chr(10)) AS contracts
  FROM r GROUP BY postcode, local_authority_district_ons_code
), s AS (
  SELECT postcode, local_authority_district_ons_code AS code, local_authority_district_ons,
         count(*) FILTER (WHERE subsidy_control_status = 'Gigabit Grey/Black')::BIGINT AS gigabit_gb,
         count(*) FILTER (WHERE subsidy_control_status = 'Gigabit Under Review')::BIGINT AS gigabit_ur,
         count(*) FILTER (WHERE subsidy_control_status = 'Gigabit White')::BIGINT AS gigabit_white
  FROM r GROUP BY postcode, local_authority_district_ons_code, local_authority_district_ons
), p AS (
  SELECT postcode, admin_district_code,
         '{' || CAST(lat AS VARCHAR) || ', ' || CAST(lon AS VARCHAR) || '}' AS geo_point_2d
  FROM postcode_points WHERE admin_district_code IN ('E06000022', 'E06000023', 'E06000024', 'E06000025')
)
SELECT g.postcode, g.max_date, g.min_date, g.current_gigabit_prop, g.current_gigabit_count, g.future_gigabit_prop, g.future_gigabit_count, g.bduk_gis_prop, g.bduk_gis_count, g.bduk_vouchers_prop, g.bduk_vouchers_count, g.bduk_hubs_prop, g.bduk_hubs_count, g.suppliers, g.contracts,
       p.admin_district_code AS ladcd, p.geo_point_2d, s.local_authority_district_ons,
       s.gigabit_gb, s.gigabit_ur, s.gigabit_white
FROM g JOIN p ON p.postcode = g.postcode JOIN s ON s.postcode = g.postcode
