-- Groups of identical readings (NULL equal to NULL) with two or more copies.
SELECT rnum, source_file, month_year, latitude, longitude, copies FROM (
  SELECT latitude, longitude, month_year, hour_ref, rnum, pci_top1_3uk, rssi_top1_3uk, ssb_idx_top1_3uk, sinr_top1_3uk, rsrp_top1_3uk, rsrq_top1_3uk, arfcn_top1_3uk, add_plmn_top1_3uk, mcc_top1_3uk, mnc_top1_3uk, nr_mode_top1_3uk, pci_top1_ee, rssi_top1_ee, ssb_idx_top1_ee, sinr_top1_ee, rsrp_top1_ee, rsrq_top1_ee, arfcn_top1_ee, add_plmn_top1_ee, mcc_top1_ee, mnc_top1_ee, nr_mode_top1_ee, pci_top1_o2, rssi_top1_o2, ssb_idx_top1_o2, sinr_top1_o2, rsrp_top1_o2, rsrq_top1_o2, arfcn_top1_o2, add_plmn_top1_o2, mcc_top1_o2, mnc_top1_o2, nr_mode_top1_o2, pci_top1_vf, rssi_top1_vf, ssb_idx_top1_vf, sinr_top1_vf, rsrp_top1_vf, rsrq_top1_vf, arfcn_top1_vf, add_plmn_top1_vf, mcc_top1_vf, mnc_top1_vf, nr_mode_top1_vf, source_file, count(*)::BIGINT AS copies
  FROM drive_tests
  GROUP BY latitude, longitude, month_year, hour_ref, rnum, pci_top1_3uk, rssi_top1_3uk, ssb_idx_top1_3uk, sinr_top1_3uk, rsrp_top1_3uk, rsrq_top1_3uk, arfcn_top1_3uk, add_plmn_top1_3uk, mcc_top1_3uk, mnc_top1_3uk, nr_mode_top1_3uk, pci_top1_ee, rssi_top1_ee, ssb_idx_top1_ee, sinr_top1_ee, rsrp_top1_ee, rsrq_top1_ee, arfcn_top1_ee, add_plmn_top1_ee, mcc_top1_ee, mnc_top1_ee, nr_mode_top1_ee, pci_top1_o2, rssi_top1_o2, ssb_idx_top1_o2, sinr_top1_o2, rsrp_top1_o2, rsrq_top1_o2, arfcn_top1_o2, add_plmn_top1_o2, mcc_top1_o2, mnc_top1_o2, nr_mode_top1_o2, pci_top1_vf, rssi_top1_vf, ssb_idx_top1_vf, sinr_top1_vf, rsrp_top1_vf, rsrq_top1_vf, arfcn_top1_vf, add_plmn_top1_vf, mcc_top1_vf, mnc_top1_vf, nr_mode_top1_vf, source_file
) WHERE copies > 1
