-- Readings per network and 5G mode, with the share of the network's readings that have a mode.
WITH r AS (SELECT * FROM drive_tests WHERE latitude BETWEEN 51.270 AND 51.9 AND longitude BETWEEN -3.021 AND -2.252),
modes AS (
  SELECT '3uk' AS network, nr_mode_top1_3uk AS nr_mode FROM r
  UNION ALL SELECT 'ee' AS network, nr_mode_top1_ee AS nr_mode FROM r
  UNION ALL SELECT 'o2' AS network, nr_mode_top1_o2 AS nr_mode FROM r
  UNION ALL SELECT 'vf' AS network, nr_mode_top1_vf AS nr_mode FROM r
), counted AS (
  SELECT network, nr_mode, count(*)::BIGINT AS readings FROM modes GROUP BY network, nr_mode
)
SELECT network, nr_mode, readings,
       CASE WHEN nr_mode IS NOT NULL THEN readings / sum(readings) FILTER (WHERE nr_mode IS NOT NULL) OVER (PARTITION BY network) END AS share
FROM counted
