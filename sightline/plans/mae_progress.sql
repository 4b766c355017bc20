-- Runs in time order with the least-squares trend of MAE over position.
WITH r AS (SELECT * FROM (SELECT run_id, coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) AS logged_at, model_name, coalesce(additional_info.model_type, 'Unknown') AS model_type,
         coalesce(parameters, model_params, MAP {}::MAP(VARCHAR, VARCHAR)) AS params, CASE WHEN lower(CAST(metrics.mae AS VARCHAR)) LIKE '%nan%' THEN 'nan'::DOUBLE ELSE metrics.mae END AS mae,
         metrics.r2 / 100 AS r2, metrics.r2 AS r2_pct,
         coalesce(training_time_seconds, training_time, 0)::DOUBLE AS training_time,
         additional_info.config_rgb AS rgb, additional_info.config_downsample AS downsample,
         additional_info.feature_count AS feature_count
  FROM (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY model_name) = 1)) WHERE logged_at IS NOT NULL AND mae IS NOT NULL AND NOT isnan(mae)),
p AS (SELECT row_number() OVER (ORDER BY logged_at, run_id) - 1 AS position, run_id, logged_at, model_type, mae FROM r),
t AS (SELECT CASE WHEN count(*) >= 2 THEN covar_pop(mae, position) / var_pop(position) END AS slope,
             CASE WHEN count(*) >= 2 THEN avg(mae) - covar_pop(mae, position) / var_pop(position) * avg(position) END AS intercept
      FROM p)
SELECT p.*, t.slope, t.intercept FROM p CROSS JOIN t
