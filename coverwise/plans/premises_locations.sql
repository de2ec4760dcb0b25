WITH points AS (
    SELECT regexp_replace(translate(postcode, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '\s', '', 'g') AS pc,
           arg_min(lat, postcode) AS lat, arg_min(lon, postcode) AS lon
    FROM postcode_points WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1
), directory AS (
    SELECT regexp_replace(translate(pcds, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '\s', '', 'g') AS pc,
           arg_min(lat, pcds) AS lat, arg_min("long", pcds) AS lon
    FROM postcode_directory WHERE lat <> 99.999999 GROUP BY 1
), premises AS (
    SELECT DISTINCT uprn, regexp_replace(translate(postcode, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '\s', '', 'g') AS postcode
    FROM uprn_release_2025
    WHERE local_authority_district_ons_code IN ('E06000022', 'E06000023', 'E06000024', 'E06000025')
)
SELECT uprn, postcode,
       CASE WHEN p.pc IS NOT NULL THEN p.lat ELSE d.lat END AS lat,
       CASE WHEN p.pc IS NOT NULL THEN p.lon ELSE d.lon END AS lon,
       CASE WHEN p.pc IS NOT NULL THEN 'points' WHEN d.pc IS NOT NULL THEN 'directory' END AS source
FROM premises LEFT JOIN points p ON p.pc = postcode LEFT JOIN directory d ON d.pc = postcode
