-- Values of the cleaned regional measurements (keeping text-held negative numbers); the point column is left out.
SELECT
  latitude,
  longitude,
  CASE WHEN regexp_full_match(month_year, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(month_year AS DATE) END AS month_year,
  hour_ref,
  rnum,
  pci_top1_3uk,
  rssi_top1_3uk,
  ssb_idx_top1_3uk,
  CASE WHEN regexp_full_match(sinr_top1_3uk, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(sinr_top1_3uk AS DOUBLE) END AS sinr_top1_3uk,
  CASE WHEN regexp_full_match(rsrp_top1_3uk, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(rsrp_top1_3uk AS DOUBLE) END AS rsrp_top1_3uk,
  CASE WHEN regexp_full_match(rsrq_top1_3uk, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(rsrq_top1_3uk AS DOUBLE) END AS rsrq_top1_3uk,
  arfcn_top1_3uk,
  CASE WHEN regexp_full_match(add_plmn_top1_3uk, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(add_plmn_top1_3uk AS DOUBLE) END AS add_plmn_top1_3uk,
  CASE WHEN regexp_full_match(mcc_top1_3uk, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(mcc_top1_3uk AS DOUBLE) END AS mcc_top1_3uk,
  CASE WHEN regexp_full_match(mnc_top1_3uk, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(mnc_top1_3uk AS DOUBLE) END AS mnc_top1_3uk,
  CASE WHEN regexp_full_match(nr_mode_top1_3uk, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(nr_mode_top1_3uk AS DOUBLE) END AS nr_mode_top1_3uk,
  pci_top1_ee,
  rssi_top1_ee,
  ssb_idx_top1_ee,
  sinr_top1_ee,
  rsrp_top1_ee,
  rsrq_top1_ee,
  arfcn_top1_ee,
  CASE WHEN regexp_full_match(add_plmn_top1_ee, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(add_plmn_top1_ee AS DOUBLE) END AS add_plmn_top1_ee,
  mcc_top1_ee,
  mnc_top1_ee,
  CASE WHEN regexp_full_match(nr_mode_top1_ee, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(nr_mode_top1_ee AS DOUBLE) END AS nr_mode_top1_ee,
  pci_top1_o2,
  rssi_top1_o2,
  ssb_idx_top1_o2,
  CASE WHEN regexp_full_match(sinr_top1_o2, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(sinr_top1_o2 AS DOUBLE) END AS sinr_top1_o2,
  CASE WHEN regexp_full_match(rsrp_top1_o2, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(rsrp_top1_o2 AS DOUBLE) END AS rsrp_top1_o2,
  CASE WHEN regexp_full_match(rsrq_top1_o2, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(rsrq_top1_o2 AS DOUBLE) END AS rsrq_top1_o2,
  arfcn_top1_o2,
  CASE WHEN regexp_full_match(add_plmn_top1_o2, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(add_plmn_top1_o2 AS DOUBLE) END AS add_plmn_top1_o2,
  CASE WHEN regexp_full_match(mcc_top1_o2, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(mcc_top1_o2 AS DOUBLE) END AS mcc_top1_o2,
  CASE WHEN regexp_full_match(mnc_top1_o2, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(mnc_top1_o2 AS DOUBLE) END AS mnc_top1_o2,
  CASE WHEN regexp_full_match(nr_mode_top1_o2, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(nr_mode_top1_o2 AS DOUBLE) END AS nr_mode_top1_o2,
  pci_top1_vf,
  rssi_top1_vf,
  ssb_idx_top1_vf,
  CASE WHEN regexp_full_match(sinr_top1_vf, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(sinr_top1_vf AS DOUBLE) END AS sinr_top1_vf,
  CASE WHEN regexp_full_match(rsrp_top1_vf, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(rsrp_top1_vf AS DOUBLE) END AS rsrp_top1_vf,
  CASE WHEN regexp_full_match(rsrq_top1_vf, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(rsrq_top1_vf AS DOUBLE) END AS rsrq_top1_vf,
  arfcn_top1_vf,
  CASE WHEN regexp_full_match(add_plmn_top1_vf, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(add_plmn_top1_vf AS DOUBLE) END AS add_plmn_top1_vf,
  mcc_top1_vf,
  mnc_top1_vf,
  CASE WHEN regexp_full_match(nr_mode_top1_vf, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(nr_mode_top1_vf AS DOUBLE) END AS nr_mode_top1_vf,
  source_file
FROM drive_tests
WHERE latitude BETWEEN 51.270 AND 51.9 AND longitude BETWEEN -3.021 AND -2.252
