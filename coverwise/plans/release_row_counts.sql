-- Rows per release before and after the regional box.
SELECT source_file, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE latitude BETWEEN 51.270 AND 51.9 AND longitude BETWEEN -3.021 AND -2.252)::BIGINT AS rows_in_box
FROM drive_tests
GROUP BY source_file
