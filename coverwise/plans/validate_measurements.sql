-- Rows failing each measurement rule; later copies of identical rows fail exact_repeat.
WITH c AS (
  SELECT
    count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_coordinate,
    count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS null_island,
    count(*) FILTER (WHERE NOT latitude BETWEEN -90 AND 90 OR NOT longitude BETWEEN -180 AND 180) AS coordinate_out_of_range,
    count(*) FILTER (WHERE month_year IS NULL OR NOT regexp_full_match(month_year, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR try_cast(month_year AS DATE) IS NULL) AS bad_month,
    count(*) FILTER (WHERE hour_ref IS NULL OR NOT hour_ref BETWEEN 0 AND 23) AS bad_hour
  FROM drive_tests
), r AS (
  SELECT coalesce(sum(k - 1), 0) AS exact_repeat
  FROM (SELECT count(*) AS k FROM drive_tests GROUP BY latitude, longitude, month_year, hour_ref, rnum, pci_top1_3uk, rssi_top1_3uk, ssb_idx_top1_3uk, sinr_top1_3uk, rsrp_top1_3uk, rsrq_top1_3uk, arfcn_top1_3uk, add_plmn_top1_3uk, mcc_top1_3uk, mnc_top1_3uk, nr_mode_top1_3uk, pci_top1_ee, rssi_top1_ee, ssb_idx_top1_ee, sinr_top1_ee, rsrp_top1_ee, rsrq_top1_ee, arfcn_top1_ee, add_plmn_top1_ee, mcc_top1_ee, mnc_top1_ee, nr_mode_top1_ee, pci_top1_o2, rssi_top1_o2, ssb_idx_top1_o2, sinr_top1_o2, rsrp_top1_o2, rsrq_top1_o2, arfcn_top1_o2, add_plmn_top1_o2, mcc_top1_o2, mnc_top1_o2, nr_mode_top1_o2, pci_top1_vf, rssi_top1_vf, ssb_idx_top1_vf, sinr_top1_vf, rsrp_top1_vf, rsrq_top1_vf, arfcn_top1_vf, add_plmn_top1_vf, mcc_top1_vf, mnc_top1_vf, nr_mode_top1_vf, source_file)
)
SELECT 'missing_coordinate' AS reason, missing_coordinate::BIGINT AS rows FROM c
UNION ALL SELECT 'null_island', null_island::BIGINT FROM c
UNION ALL SELECT 'coordinate_out_of_range', coordinate_out_of_range::BIGINT FROM c
UNION ALL SELECT 'bad_month', bad_month::BIGINT FROM c
UNION ALL SELECT 'bad_hour', bad_hour::BIGINT FROM c
UNION ALL SELECT 'exact_repeat', exact_repeat::BIGINT FROM r
