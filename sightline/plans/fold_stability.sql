-- Per run: spread of MAE and R² over five keyed folds of original-image predictions.
WITH r AS (SELECT run_id, id, copy, fold, label, prediction, prediction - label AS error, abs(prediction - label) AS abs_error
  FROM (SELECT DISTINCT run_id, id, copy, fold, label, prediction FROM scored_images)
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)),
f AS (SELECT *, CAST(floor(5 * (('0x' || substr(md5('42:' || id || ':0:fold'), 1, 8))::BIGINT / 4294967296::DOUBLE)) AS INTEGER) AS kfold FROM r WHERE copy = 0),
pf AS (SELECT run_id, kfold, avg(abs_error) AS mae,
              CASE WHEN var_pop(label) > 0 THEN 1 - avg(error * error) / var_pop(label) END AS r2
       FROM f GROUP BY ALL)
SELECT run_id, CAST(count(*) AS INTEGER) AS n_folds, avg(mae) AS mae_mean, stddev_pop(mae) AS mae_std,
       avg(r2) AS r2_mean, stddev_pop(r2) AS r2_std, coalesce(100 * stddev_pop(mae) > 1.5, false) AS unstable
FROM pf GROUP BY run_id
