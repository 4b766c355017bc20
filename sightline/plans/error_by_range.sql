-- Per run and one-metre label range (in cm): count and MAE of original-image predictions.
WITH r AS (SELECT run_id, id, copy, fold, label, prediction, prediction - label AS error, abs(prediction - label) AS abs_error
  FROM (SELECT DISTINCT run_id, id, copy, fold, label, prediction FROM scored_images)
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction))
SELECT run_id, CAST(floor((100 * label) / 100::DOUBLE) * 100 AS INTEGER) AS range_low,
       count(*) AS n, avg(abs_error) AS mae
FROM r WHERE copy = 0 AND 100 * label >= 0 AND 100 * label < 500
GROUP BY ALL
