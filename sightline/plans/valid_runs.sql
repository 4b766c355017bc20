-- Runs and trials kept as valid: MAE below 10 (a missing or NaN MAE counts as 999).
WITH r AS (SELECT run_id, coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) AS logged_at, model_name, coalesce(additional_info.model_type, 'Unknown') AS model_type,
         coalesce(parameters, model_params, MAP {}::MAP(VARCHAR, VARCHAR)) AS params, CASE WHEN lower(CAST(metrics.mae AS VARCHAR)) LIKE '%nan%' THEN 'nan'::DOUBLE ELSE metrics.mae END AS mae,
         metrics.r2 / 100 AS r2, metrics.r2 AS r2_pct,
         coalesce(training_time_seconds, training_time, 0)::DOUBLE AS training_time,
         additional_info.config_rgb AS rgb, additional_info.config_downsample AS downsample,
         additional_info.feature_count AS feature_count
  FROM (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY model_name) = 1)),
u AS (SELECT 'run' AS source, run_id, CAST(NULL AS BIGINT) AS search_id, CAST(NULL AS BIGINT) AS iteration,
             CASE WHEN mae IS NULL OR isnan(mae) THEN 999 ELSE mae END AS mae FROM r
      UNION ALL
      SELECT 'trial', CAST(NULL AS BIGINT), search_id, iteration,
             CASE WHEN mae IS NULL OR isnan(mae) THEN 999 ELSE mae END FROM trial_log
      WHERE CASE WHEN mae IS NULL OR isnan(mae) THEN 999 ELSE mae END < 999)
SELECT DISTINCT * FROM u WHERE mae < 10
