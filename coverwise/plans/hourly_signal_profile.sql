-- Median rssi per network for each hour of the day over the region.
SELECT hour_ref, median(rssi_top1_3uk) AS rssi_top1_3uk, median(rssi_top1_ee) AS rssi_top1_ee,
       median(rssi_top1_o2) AS rssi_top1_o2, median(rssi_top1_vf) AS rssi_top1_vf
FROM drive_tests WHERE latitude BETWEEN 51.270 AND 51.9 AND longitude BETWEEN -3.021 AND -2.252
GROUP BY hour_ref
