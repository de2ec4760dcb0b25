-- Row count rounded to whole millions (halves away from zero).
SELECT round(count(*)::DOUBLE, -6) / 1e6 AS rows_million, count(*)::BIGINT AS rows
FROM drive_tests
