-- Region premises postcodes with no entry in the postcode points.
SELECT postcode, count(*)::BIGINT AS premises
FROM uprn_release_2025
WHERE local_authority_district_ons_code IN ('E06000022', 'E06000023', 'E06000024', 'E06000025')
  AND postcode NOT IN (SELECT postcode FROM postcode_points)
GROUP BY postcode
