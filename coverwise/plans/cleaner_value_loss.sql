-- Per text metric column: numeric values, numeric values the token rule nulls, other values.
WITH r AS (SELECT * FROM drive_tests WHERE latitude BETWEEN 51.270 AND 51.9 AND longitude BETWEEN -3.021 AND -2.252)
SELECT 'sinr_top1_3uk' AS column_name, count(*) FILTER (WHERE regexp_full_match(sinr_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(sinr_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(sinr_top1_3uk, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE sinr_top1_3uk IS NOT NULL AND NOT regexp_full_match(sinr_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'rsrp_top1_3uk' AS column_name, count(*) FILTER (WHERE regexp_full_match(rsrp_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(rsrp_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(rsrp_top1_3uk, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE rsrp_top1_3uk IS NOT NULL AND NOT regexp_full_match(rsrp_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'rsrq_top1_3uk' AS column_name, count(*) FILTER (WHERE regexp_full_match(rsrq_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(rsrq_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(rsrq_top1_3uk, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE rsrq_top1_3uk IS NOT NULL AND NOT regexp_full_match(rsrq_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'add_plmn_top1_3uk' AS column_name, count(*) FILTER (WHERE regexp_full_match(add_plmn_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(add_plmn_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(add_plmn_top1_3uk, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE add_plmn_top1_3uk IS NOT NULL AND NOT regexp_full_match(add_plmn_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'mcc_top1_3uk' AS column_name, count(*) FILTER (WHERE regexp_full_match(mcc_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(mcc_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(mcc_top1_3uk, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE mcc_top1_3uk IS NOT NULL AND NOT regexp_full_match(mcc_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'mnc_top1_3uk' AS column_name, count(*) FILTER (WHERE regexp_full_match(mnc_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(mnc_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(mnc_top1_3uk, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE mnc_top1_3uk IS NOT NULL AND NOT regexp_full_match(mnc_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'nr_mode_top1_3uk' AS column_name, count(*) FILTER (WHERE regexp_full_match(nr_mode_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(nr_mode_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(nr_mode_top1_3uk, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE nr_mode_top1_3uk IS NOT NULL AND NOT regexp_full_match(nr_mode_top1_3uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'add_plmn_top1_ee' AS column_name, count(*) FILTER (WHERE regexp_full_match(add_plmn_top1_ee, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(add_plmn_top1_ee, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(add_plmn_top1_ee, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE add_plmn_top1_ee IS NOT NULL AND NOT regexp_full_match(add_plmn_top1_ee, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'nr_mode_top1_ee' AS column_name, count(*) FILTER (WHERE regexp_full_match(nr_mode_top1_ee, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(nr_mode_top1_ee, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(nr_mode_top1_ee, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE nr_mode_top1_ee IS NOT NULL AND NOT regexp_full_match(nr_mode_top1_ee, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'sinr_top1_o2' AS column_name, count(*) FILTER (WHERE regexp_full_match(sinr_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(sinr_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(sinr_top1_o2, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE sinr_top1_o2 IS NOT NULL AND NOT regexp_full_match(sinr_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'rsrp_top1_o2' AS column_name, count(*) FILTER (WHERE regexp_full_match(rsrp_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(rsrp_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(rsrp_top1_o2, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE rsrp_top1_o2 IS NOT NULL AND NOT regexp_full_match(rsrp_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'rsrq_top1_o2' AS column_name, count(*) FILTER (WHERE regexp_full_match(rsrq_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(rsrq_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(rsrq_top1_o2, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE rsrq_top1_o2 IS NOT NULL AND NOT regexp_full_match(rsrq_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'add_plmn_top1_o2' AS column_name, count(*) FILTER (WHERE regexp_full_match(add_plmn_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(add_plmn_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(add_plmn_top1_o2, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE add_plmn_top1_o2 IS NOT NULL AND NOT regexp_full_match(add_plmn_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'mcc_top1_o2' AS column_name, count(*) FILTER (WHERE regexp_full_match(mcc_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(mcc_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(mcc_top1_o2, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE mcc_top1_o2 IS NOT NULL AND NOT regexp_full_match(mcc_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'mnc_top1_o2' AS column_name, count(*) FILTER (WHERE regexp_full_match(mnc_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(mnc_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(mnc_top1_o2, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE mnc_top1_o2 IS NOT NULL AND NOT regexp_full_match(mnc_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'nr_mode_top1_o2' AS column_name, count(*) FILTER (WHERE regexp_full_match(nr_mode_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(nr_mode_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(nr_mode_top1_o2, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE nr_mode_top1_o2 IS NOT NULL AND NOT regexp_full_match(nr_mode_top1_o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'sinr_top1_vf' AS column_name, count(*) FILTER (WHERE regexp_full_match(sinr_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(sinr_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(sinr_top1_vf, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE sinr_top1_vf IS NOT NULL AND NOT regexp_full_match(sinr_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'rsrp_top1_vf' AS column_name, count(*) FILTER (WHERE regexp_full_match(rsrp_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(rsrp_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(rsrp_top1_vf, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE rsrp_top1_vf IS NOT NULL AND NOT regexp_full_match(rsrp_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'rsrq_top1_vf' AS column_name, count(*) FILTER (WHERE regexp_full_match(rsrq_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(rsrq_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(rsrq_top1_vf, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE rsrq_top1_vf IS NOT NULL AND NOT regexp_full_match(rsrq_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'add_plmn_top1_vf' AS column_name, count(*) FILTER (WHERE regexp_full_match(add_plmn_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(add_plmn_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(add_plmn_top1_vf, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE add_plmn_top1_vf IS NOT NULL AND NOT regexp_full_match(add_plmn_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
UNION ALL
SELECT 'nr_mode_top1_vf' AS column_name, count(*) FILTER (WHERE regexp_full_match(nr_mode_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS numeric, count(*) FILTER (WHERE regexp_full_match(nr_mode_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_matches(nr_mode_top1_vf, '-|n\.a\.|/|[A-Z]'))::BIGINT AS lost, count(*) FILTER (WHERE nr_mode_top1_vf IS NOT NULL AND NOT regexp_full_match(nr_mode_top1_vf, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS tokens FROM r
