with included as (
  select 'gis' as scheme, bduk_gis_supplier as supplier, bduk_gis_contract_name as contract_name, uprn, current_gigabit, local_authority_district_ons_code as code, bduk_gis_final_coverage_date as coverage_date from uprn_release_2025 where bduk_gis union all
  select 'vouchers' as scheme, bduk_vouchers_supplier as supplier, bduk_vouchers_contract_name as contract_name, uprn, current_gigabit, local_authority_district_ons_code as code, null::date as coverage_date from uprn_release_2025 where bduk_vouchers union all
  select 'superfast' as scheme, bduk_superfast_supplier as supplier, bduk_superfast_contract_name as contract_name, uprn, current_gigabit, local_authority_district_ons_code as code, null::date as coverage_date from uprn_release_2025 where bduk_superfast union all
  select 'hubs' as scheme, bduk_hubs_supplier as supplier, bduk_hubs_contract_name as contract_name, uprn, current_gigabit, local_authority_district_ons_code as code, null::date as coverage_date from uprn_release_2025 where bduk_hubs
)
select scheme, supplier, contract_name, count(distinct uprn) as premises,
  count(distinct uprn) filter (where current_gigabit) as gigabit, count(distinct code) as districts,
  min(coverage_date) as first_date, max(coverage_date) as last_date
from included
group by scheme, supplier, contract_name
