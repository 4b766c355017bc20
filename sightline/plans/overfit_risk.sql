-- Per run: overfitting risk points from fold spread, augmentation gap and error level (cm).
WITH r AS (SELECT run_id, id, copy, fold, label, prediction, prediction - label AS error, abs(prediction - label) AS abs_error
  FROM (SELECT DISTINCT run_id, id, copy, fold, label, prediction FROM scored_images)
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)),
o AS (SELECT *, CAST(floor(5 * (('0x' || substr(md5('42:' || id || ':0:fold'), 1, 8))::BIGINT / 4294967296::DOUBLE)) AS INTEGER) AS kfold FROM r WHERE copy = 0),
pf AS (SELECT run_id, kfold, avg(abs_error) AS mae FROM o GROUP BY ALL),
fs AS (SELECT run_id, 100 * stddev_pop(mae) AS s FROM pf GROUP BY run_id),
t AS (SELECT *, (('0x' || substr(md5('42:' || id || ':0:half'), 1, 8))::BIGINT / 4294967296::DOUBLE) < 0.5 AS a FROM r),
ga AS (SELECT run_id, 100 * abs(avg(CASE WHEN copy = 0 AND a THEN abs_error END)
                             - avg(CASE WHEN copy > 0 AND NOT a THEN abs_error END)) AS g FROM t GROUP BY run_id),
lv AS (SELECT run_id, 100 * avg(abs_error) AS m FROM o GROUP BY run_id),
p AS (SELECT ga.run_id,
             CASE WHEN s > 2 THEN 3 WHEN s > 1 THEN 2 WHEN s > 0.5 THEN 1 ELSE 0 END AS fold_points,
             CASE WHEN g > 3 THEN 3 WHEN g > 1.5 THEN 2 WHEN g > 0.5 THEN 1 ELSE 0 END AS gap_points,
             CASE WHEN m < 6 THEN 3 WHEN m < 8 THEN 1 ELSE 0 END AS mae_points
      FROM ga LEFT JOIN fs USING (run_id) LEFT JOIN lv USING (run_id))
SELECT run_id, CAST(fold_points AS INTEGER) AS fold_points, CAST(gap_points AS INTEGER) AS gap_points,
       CAST(mae_points AS INTEGER) AS mae_points,
       CAST(fold_points + gap_points + mae_points AS INTEGER) AS score,
       CASE WHEN fold_points + gap_points + mae_points >= 6 THEN 'VERY HIGH'
            WHEN fold_points + gap_points + mae_points >= 4 THEN 'HIGH'
            WHEN fold_points + gap_points + mae_points >= 2 THEN 'MODERATE' ELSE 'LOW' END AS level
FROM p
