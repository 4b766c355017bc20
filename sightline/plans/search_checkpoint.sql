-- Per search: the state it resumes from.
WITH f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) AS logged_at,
    row_number() OVER (PARTITION BY search_id, iteration ORDER BY coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) NULLS LAST, mae, training_time, phase) AS rn
    FROM (SELECT lower(trim(trainer)) AS trainer, search_id, iteration, timestamp, config.load_rgb AS load_rgb,
         config.downsample_factor AS downsample_factor, config.model_params AS model_params, mae, r2, training_time, phase
  FROM trial_log)) WHERE rn = 1),
a AS (SELECT search_id, min(trainer) AS trainer, max(iteration) AS last_iteration,
             arg_max(phase, iteration) AS phase, count(*) AS trials, count(*) FILTER (WHERE mae = 999) AS failures
      FROM f GROUP BY search_id),
b AS (SELECT search_id, mae AS best_mae, iteration AS best_iteration, load_rgb AS best_load_rgb,
             downsample_factor AS best_downsample, model_params AS best_params
      FROM f WHERE mae < 999 QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY mae, iteration) = 1)
SELECT a.*, b.best_mae, b.best_iteration, b.best_load_rgb, b.best_downsample, b.best_params
FROM a LEFT JOIN b USING (search_id)
