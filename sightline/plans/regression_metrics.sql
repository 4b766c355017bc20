-- Per run: n, MAE, MSE and R² of original-image predictions.
WITH r AS (SELECT run_id, id, copy, fold, label, prediction, prediction - label AS error, abs(prediction - label) AS abs_error
  FROM (SELECT DISTINCT run_id, id, copy, fold, label, prediction FROM scored_images)
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction))
SELECT run_id, count(*) AS n, avg(abs_error) AS mae, avg(error * error) AS mse,
       CASE WHEN var_pop(label) > 0 THEN 1 - avg(error * error) / var_pop(label) END AS r2,
       CASE WHEN var_pop(label) > 0 THEN 100 * (1 - avg(error * error) / var_pop(label)) END AS r2_pct
FROM r WHERE copy = 0 GROUP BY run_id
