-- Median rssi per network and month over the region.
SELECT month, median(rssi_top1_3uk) AS rssi_top1_3uk, median(rssi_top1_ee) AS rssi_top1_ee,
       median(rssi_top1_o2) AS rssi_top1_o2, median(rssi_top1_vf) AS rssi_top1_vf,
       count(*)::BIGINT AS readings
FROM (
  SELECT *, CASE WHEN regexp_full_match(month_year, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(month_year AS DATE) END AS month
  FROM drive_tests WHERE latitude BETWEEN 51.270 AND 51.9 AND longitude BETWEEN -3.021 AND -2.252
) WHERE month IS NOT NULL
GROUP BY month
