-- Per run: summary statistics of signed and absolute error of original-image predictions.
WITH r AS (SELECT run_id, id, copy, fold, label, prediction, prediction - label AS error, abs(prediction - label) AS abs_error
  FROM (SELECT DISTINCT run_id, id, copy, fold, label, prediction FROM scored_images)
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction))
SELECT run_id, avg(error) AS mean_error, quantile_cont(error, 0.5) AS median_error,
       stddev_pop(error) AS std_error, avg(abs_error) AS mean_abs_error,
       quantile_cont(abs_error, 0.5) AS median_abs_error, max(abs_error) AS max_abs_error,
       quantile_cont(abs_error, 0.9) AS p90_abs_error
FROM r WHERE copy = 0 GROUP BY run_id
