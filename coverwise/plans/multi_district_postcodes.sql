-- Postcodes recorded under two or more district codes.
SELECT postcode, count(DISTINCT local_authority_district_ons_code)::BIGINT AS districts,
       array_to_string(list_sort(list_distinct(list(local_authority_district_ons_code))), ',') AS codes
FROM uprn_release_2025
GROUP BY postcode
HAVING count(DISTINCT local_authority_district_ons_code) >= 2
