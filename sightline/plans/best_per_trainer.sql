-- Per trainer: the valid trial with the lowest MAE (ties by iteration, then search).
WITH t AS (SELECT * FROM (SELECT lower(trim(trainer)) AS trainer, search_id, iteration, timestamp, config.load_rgb AS load_rgb,
         config.downsample_factor AS downsample_factor, config.model_params AS model_params, mae, r2, training_time, phase
  FROM trial_log) WHERE mae < 999 AND mae <= 10)
SELECT trainer, mae, search_id, iteration, phase, load_rgb, downsample_factor, model_params
FROM t QUALIFY row_number() OVER (PARTITION BY trainer ORDER BY mae, iteration, search_id) = 1
