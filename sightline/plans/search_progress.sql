-- Per trainer and phase: count, best and mean valid MAE, with per-trainer trends.
WITH k AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) AS logged_at,
    row_number() OVER (PARTITION BY search_id, iteration ORDER BY coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) NULLS LAST, mae, training_time, phase) AS rn
    FROM (SELECT lower(trim(trainer)) AS trainer, search_id, iteration, timestamp, config.load_rgb AS load_rgb,
         config.downsample_factor AS downsample_factor, config.model_params AS model_params, mae, r2, training_time, phase
  FROM trial_log)) WHERE rn = 1) WHERE mae < 999 AND mae <= 10),
ph AS (SELECT trainer, phase, count(*) AS n, min(mae) AS min_mae, avg(mae) AS avg_mae FROM k GROUP BY ALL),
sl AS (SELECT trainer,
              CASE WHEN var_pop(iteration) > 0 THEN covar_pop(mae, iteration) / var_pop(iteration) END AS slope_iteration,
              CASE WHEN var_pop(training_time) > 0 THEN covar_pop(mae, training_time) / var_pop(training_time) END AS slope_time
       FROM k GROUP BY trainer)
SELECT ph.*, sl.slope_iteration, sl.slope_time FROM ph JOIN sl USING (trainer)
