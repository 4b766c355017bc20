-- Per run: least-squares line of absolute error against the label.
WITH r AS (SELECT run_id, id, copy, fold, label, prediction, prediction - label AS error, abs(prediction - label) AS abs_error
  FROM (SELECT DISTINCT run_id, id, copy, fold, label, prediction FROM scored_images)
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction))
SELECT run_id, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(label) > 0 THEN covar_pop(abs_error, label) / var_pop(label) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(label) > 0
            THEN avg(abs_error) - covar_pop(abs_error, label) / var_pop(label) * avg(label) END AS intercept
FROM r WHERE copy = 0 GROUP BY run_id
