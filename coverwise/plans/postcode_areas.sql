-- Distinct two-character postcode prefixes in the combined authority.
SELECT DISTINCT substr(pcds, 1, 2) AS area
FROM postcode_directory
WHERE oslaua IN (SELECT ladcd FROM districts WHERE cauthnm = 'West of England')
