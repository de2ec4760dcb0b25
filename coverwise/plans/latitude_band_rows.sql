-- Readings between 51 and 52 degrees of latitude, bounds included.
SELECT * FROM drive_tests WHERE latitude BETWEEN 51 AND 52
