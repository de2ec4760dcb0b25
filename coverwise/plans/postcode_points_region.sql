-- Region postcodes with district code and location label.
SELECT postcode, admin_district_code AS ladcd,
       '{' || CAST(lat AS VARCHAR) || ', ' || CAST(lon AS VARCHAR) || '}' AS geo_point_2d
FROM postcode_points WHERE admin_district_code IN ('E06000022', 'E06000023', 'E06000024', 'E06000025')
