with statuses as (
  select distinct subsidy_control_status as status from uprn_release_2025 where subsidy_control_status is not null
),
region as (
  select * from uprn_release_2025
  where local_authority_district_ons_code in ('E06000022', 'E06000023', 'E06000024', 'E06000025')
)
select postcode, local_authority_district_ons_code, local_authority_district_ons, status,
  count(*) filter (where subsidy_control_status = status) as premises
from region, statuses
group by all
