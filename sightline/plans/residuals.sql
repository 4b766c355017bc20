-- Signed and absolute error of every distinct stored prediction that has a label.
SELECT run_id, id, copy, fold, label, prediction, prediction - label AS error, abs(prediction - label) AS abs_error
  FROM (SELECT DISTINCT run_id, id, copy, fold, label, prediction FROM scored_images)
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)
