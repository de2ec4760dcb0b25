-- Coverage of the four postcode areas matched to authority postcodes.
SELECT d.pcds, d.lat, d.long, d.oslaua, l.ladnm, c.*,
       '{' || CAST(d.lat AS VARCHAR) || ', ' || CAST(d.long AS VARCHAR) || '}' AS geo_point_2d
FROM postcode_directory d
JOIN districts l ON d.oslaua = l.ladcd
JOIN fixed_coverage c ON d.pcds = c.postcode_space
WHERE l.cauthnm = 'West of England' AND c.postcode_area IN ('BA', 'SN', 'BS', 'GL')
