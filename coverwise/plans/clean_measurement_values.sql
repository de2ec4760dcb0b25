-- Values of the cleaned regional measurements (with the token rule that nulls any value holding a hyphen, n.a., a slash or a capital); the point column is left out.
SELECT
  latitude,
  longitude,
  CASE WHEN regexp_full_match(month_year, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(month_year AS DATE) END AS month_year,
  hour_ref,
  rnum,
  pci_top1_3uk,
  rssi_top1_3uk,
  ssb_idx_top1_3uk,
  CASE WHEN NOT regexp_matches(sinr_top1_3uk, '-|n\.a\.|/|[A-Z]') THEN CAST(sinr_top1_3uk AS DOUBLE) END AS sinr_top1_3uk,
  CASE WHEN NOT regexp_matches(rsrp_top1_3uk, '-|n\.a\.|/|[A-Z]') THEN CAST(rsrp_top1_3uk AS DOUBLE) END AS rsrp_top1_3uk,
  CASE WHEN NOT regexp_matches(rsrq_top1_3uk, '-|n\.a\.|/|[A-Z]') THEN CAST(rsrq_top1_3uk AS DOUBLE) END AS rsrq_top1_3uk,
  arfcn_top1_3uk,
  CASE WHEN NOT regexp_matches(add_plmn_top1_3uk, '-|n\.a\.|/|[A-Z]') THEN CAST(add_plmn_top1_3uk AS DOUBLE) END AS add_plmn_top1_3uk,
  CASE WHEN NOT regexp_matches(mcc_top1_3uk, '-|n\.a\.|/|[A-Z]') THEN CAST(mcc_top1_3uk AS DOUBLE) END AS mcc_top1_3uk,
  CASE WHEN NOT regexp_matches(mnc_top1_3uk, '-|n\.a\.|/|[A-Z]') THEN CAST(mnc_top1_3uk AS DOUBLE) END AS mnc_top1_3uk,
  CASE WHEN NOT regexp_matches(nr_mode_top1_3uk, '-|n\.a\.|/|[A-Z]') THEN CAST(nr_mode_top1_3uk AS DOUBLE) END AS nr_mode_top1_3uk,
  pci_top1_ee,
  rssi_top1_ee,
  ssb_idx_top1_ee,
  sinr_top1_ee,
  rsrp_top1_ee,
  rsrq_top1_ee,
  arfcn_top1_ee,
  CASE WHEN NOT regexp_matches(add_plmn_top1_ee, '-|n\.a\.|/|[A-Z]') THEN CAST(add_plmn_top1_ee AS DOUBLE) END AS add_plmn_top1_ee,
  mcc_top1_ee,
  mnc_top1_ee,
  CASE WHEN NOT regexp_matches(nr_mode_top1_ee, '-|n\.a\.|/|[A-Z]') THEN CAST(nr_mode_top1_ee AS DOUBLE) END AS nr_mode_top1_ee,
  pci_top1_o2,
  rssi_top1_o2,
  ssb_idx_top1_o2,
  CASE WHEN NOT regexp_matches(sinr_top1_o2, '-|n\.a\.|/|[A-Z]') THEN CAST(sinr_top1_o2 AS DOUBLE) END AS sinr_top1_o2,
  CASE WHEN NOT regexp_matches(rsrp_top1_o2, '-|n\.a\.|/|[A-Z]') THEN CAST(rsrp_top1_o2 AS DOUBLE) END AS rsrp_top1_o2,
  CASE WHEN NOT regexp_matches(rsrq_top1_o2, '-|n\.a\.|/|[A-Z]') THEN CAST(rsrq_top1_o2 AS DOUBLE) END AS rsrq_top1_o2,
  arfcn_top1_o2,
  CASE WHEN NOT regexp_matches(add_plmn_top1_o2, '-|n\.a\.|/|[A-Z]') THEN CAST(add_plmn_top1_o2 AS DOUBLE) END AS add_plmn_top1_o2,
  CASE WHEN NOT regexp_matches(mcc_top1_o2, '-|n\.a\.|/|[A-Z]') THEN CAST(mcc_top1_o2 AS DOUBLE) END AS mcc_top1_o2,
  CASE WHEN NOT regexp_matches(mnc_top1_o2, '-|n\.a\.|/|[A-Z]') THEN CAST(mnc_top1_o2 AS DOUBLE) END AS mnc_top1_o2,
  CASE WHEN NOT regexp_matches(nr_mode_top1_o2, '-|n\.a\.|/|[A-Z]') THEN CAST(nr_mode_top1_o2 AS DOUBLE) END AS nr_mode_top1_o2,
  pci_top1_vf,
  rssi_top1_vf,
  ssb_idx_top1_vf,
  CASE WHEN NOT regexp_matches(sinr_top1_vf, '-|n\.a\.|/|[A-Z]') THEN CAST(sinr_top1_vf AS DOUBLE) END AS sinr_top1_vf,
  CASE WHEN NOT regexp_matches(rsrp_top1_vf, '-|n\.a\.|/|[A-Z]') THEN CAST(rsrp_top1_vf AS DOUBLE) END AS rsrp_top1_vf,
  CASE WHEN NOT regexp_matches(rsrq_top1_vf, '-|n\.a\.|/|[A-Z]') THEN CAST(rsrq_top1_vf AS DOUBLE) END AS rsrq_top1_vf,
  arfcn_top1_vf,
  CASE WHEN NOT regexp_matches(add_plmn_top1_vf, '-|n\.a\.|/|[A-Z]') THEN CAST(add_plmn_top1_vf AS DOUBLE) END AS add_plmn_top1_vf,
  mcc_top1_vf,
  mnc_top1_vf,
  CASE WHEN NOT regexp_matches(nr_mode_top1_vf, '-|n\.a\.|/|[A-Z]') THEN CAST(nr_mode_top1_vf AS DOUBLE) END AS nr_mode_top1_vf,
  source_file
FROM drive_tests
WHERE latitude BETWEEN 51.270 AND 51.9 AND longitude BETWEEN -3.021 AND -2.252
