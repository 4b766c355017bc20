-- Per run: lean of the mean error and unevenness of error across label ranges.
WITH r AS (SELECT * FROM (SELECT run_id, id, copy, fold, label, prediction, prediction - label AS error, abs(prediction - label) AS abs_error
  FROM (SELECT DISTINCT run_id, id, copy, fold, label, prediction FROM scored_images)
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)) WHERE copy = 0),
m AS (SELECT run_id, avg(error) AS mean_error FROM r GROUP BY run_id),
g AS (SELECT run_id, floor((100 * label) / 100::DOUBLE) AS rl, count(*) AS n, avg(abs_error) AS mae
      FROM r WHERE 100 * label >= 0 AND 100 * label < 500 GROUP BY ALL),
q AS (SELECT run_id, max(mae) AS max_range_mae, min(mae) AS min_range_mae FROM g WHERE n > 10 GROUP BY run_id)
SELECT m.run_id, mean_error, 100 * abs(mean_error) > 1 AS biased, max_range_mae, min_range_mae,
       coalesce(max_range_mae > 2 * min_range_mae, false) AS uneven
FROM m LEFT JOIN q USING (run_id)
