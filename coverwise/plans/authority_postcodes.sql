-- Directory postcodes of the combined authority with district names.
SELECT d.pcds, d.lat, d.long, d.oslaua, l.ladnm
FROM postcode_directory d JOIN districts l ON d.oslaua = l.ladcd
WHERE l.cauthnm = 'West of England'
