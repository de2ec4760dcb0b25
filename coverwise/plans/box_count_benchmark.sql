-- Rows of the drive-test table, and rows inside the regional box.
SELECT count(*)::BIGINT AS rows_total,
       count(*) FILTER (WHERE latitude BETWEEN 51.270 AND 51.9 AND longitude BETWEEN -3.021 AND -2.252)::BIGINT AS rows_in_box
FROM drive_tests
