-- Every trial-log row with the trainer name trimmed and lower-cased and the config flattened.
SELECT lower(trim(trainer)) AS trainer, search_id, iteration, timestamp, config.load_rgb AS load_rgb,
         config.downsample_factor AS downsample_factor, config.model_params AS model_params, mae, r2, training_time, phase
  FROM trial_log
