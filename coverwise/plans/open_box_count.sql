-- Rows strictly inside the exploratory box.
SELECT count(*)::BIGINT AS rows
FROM drive_tests
WHERE latitude > 51 AND latitude < 52 AND longitude > -3 AND longitude < -1
