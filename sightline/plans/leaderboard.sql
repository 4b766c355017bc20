-- The ten runs with the lowest holdout MAE.
WITH r AS (SELECT run_id, coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) AS logged_at, model_name, coalesce(additional_info.model_type, 'Unknown') AS model_type,
         coalesce(parameters, model_params, MAP {}::MAP(VARCHAR, VARCHAR)) AS params, CASE WHEN lower(CAST(metrics.mae AS VARCHAR)) LIKE '%nan%' THEN 'nan'::DOUBLE ELSE metrics.mae END AS mae,
         metrics.r2 / 100 AS r2, metrics.r2 AS r2_pct,
         coalesce(training_time_seconds, training_time, 0)::DOUBLE AS training_time,
         additional_info.config_rgb AS rgb, additional_info.config_downsample AS downsample,
         additional_info.feature_count AS feature_count
  FROM (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY model_name) = 1))
SELECT CAST(row_number() OVER (ORDER BY mae, logged_at NULLS LAST, model_name, run_id) AS INTEGER) AS rank,
       run_id, model_name, model_type, mae, r2_pct, training_time, logged_at
FROM r WHERE mae IS NOT NULL AND NOT isnan(mae)
ORDER BY mae, logged_at NULLS LAST, model_name, run_id LIMIT 10
