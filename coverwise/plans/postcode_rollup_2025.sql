-- Postcode rollup of the 2025 premises release.
WITH r AS (
  SELECT * FROM uprn_release_2025 WHERE local_authority_district_ons_code IN ('E06000022', 'E06000023', 'E06000024', 'E06000025')
), g AS (
  SELECT postcode, local_authority_district_ons_code AS code,
         max(bduk_gis_final_coverage_date) AS max_date,
         min(bduk_gis_final_coverage_date) AS min_date,
         count(*) FILTER (WHERE current_gigabit) * 100.0 / nullif(count(current_gigabit), 0) AS current_gigabit_prop,
         count(*) FILTER (WHERE current_gigabit)::BIGINT AS current_gigabit_count,
         count(*) FILTER (WHERE future_gigabit) * 100.0 / nullif(count(future_gigabit), 0) AS future_gigabit_prop,
         count(*) FILTER (WHERE future_gigabit)::BIGINT AS future_gigabit_count,
         count(*) FILTER (WHERE bduk_gis) * 100.0 / nullif(count(bduk_gis), 0) AS bduk_gis_prop,
         count(*) FILTER (WHERE bduk_gis)::BIGINT AS bduk_gis_count,
         count(*) FILTER (WHERE bduk_vouchers) * 100.0 / nullif(count(bduk_vouchers), 0) AS bduk_vouchers_prop,
         count(*) FILTER (WHERE bduk_vouchers)::BIGINT AS bduk_vouchers_count,
         count(*) FILTER (WHERE bduk_hubs) * 100.0 / nullif(count(bduk_hubs), 0) AS bduk_hubs_prop,
         count(*) FILTER (WHERE bduk_hubs)::BIGINT AS bduk_hubs_count,
         array_to_string(list_sort(list_distinct(list(bduk_gis_supplier) FILTER (WHERE bduk_gis_supplier IS NOT NULL))), chr(10)) AS gis_suppliers,
         array_to_string(list_sort(list_distinct(list(bduk_gis_contract_name) FILTER (WHERE bduk_gis_contract_name IS NOT NULL))), chr(10)) AS gis_contracts,
         array_to_string(list_sort(list_distinct(list(bduk_vouchers_supplier) FILTER (WHERE bduk_vouchers_supplier IS NOT NULL))), chr(10)) AS vouchers_suppliers,
         array_to_string(list_sort(list_distinct(list(bduk_vouchers_contract_name) FILTER (WHERE bduk_vouchers_contract_name IS NOT NULL))), chr(10)) AS vouchers_contracts,
         array_to_string(list_sort(list_distinct(list(bduk_superfast_supplier) FILTER (WHERE bduk_superfast_supplier IS NOT NULL))), chr(10)) AS superfast_suppliers,
         array_to_string(list_sort(list_distinct(list(bduk_superfast_contract_name) FILTER (WHERE bduk_superfast_contract_name IS NOT NULL))), chr(10)) AS superfast_contracts,
         array_to_string(list_sort(list_distinct(list(bduk_hubs_supplier) FILTER (WHERE bduk_hubs_supplier IS NOT NULL))), chr(10)) AS hubs_suppliers,
         array_to_string(list_sort(list_distinct(list(bduk_hubs_contract_name) FILTER (WHERE bduk_hubs_contract_name IS NOT NULL))), chr(10)) AS hubs_contracts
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
SELECT g.postcode, g.max_date, g.min_date, g.current_gigabit_prop, g.current_gigabit_count, g.future_gigabit_prop, g.future_gigabit_count, g.bduk_gis_prop, g.bduk_gis_count, g.bduk_vouchers_prop, g.bduk_vouchers_count, g.bduk_hubs_prop, g.bduk_hubs_count, g.gis_suppliers, g.gis_contracts, g.vouchers_suppliers, g.vouchers_contracts, g.superfast_suppliers, g.superfast_contracts, g.hubs_suppliers, g.hubs_contracts,
       p.admin_district_code AS ladcd, p.geo_point_2d, s.local_authority_district_ons,
       s.gigabit_gb, s.gigabit_ur, s.gigabit_white
FROM g JOIN p ON p.postcode = g.postcode JOIN s ON s.postcode = g.postcode
