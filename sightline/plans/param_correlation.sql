-- Pearson correlation with MAE of each run parameter numeric in every kept run, and ingest settings.
WITH r AS (SELECT * FROM (SELECT run_id, coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) AS logged_at, model_name, coalesce(additional_info.model_type, 'Unknown') AS model_type,
         coalesce(parameters, model_params, MAP {}::MAP(VARCHAR, VARCHAR)) AS params, CASE WHEN lower(CAST(metrics.mae AS VARCHAR)) LIKE '%nan%' THEN 'nan'::DOUBLE ELSE metrics.mae END AS mae,
         metrics.r2 / 100 AS r2, metrics.r2 AS r2_pct,
         coalesce(training_time_seconds, training_time, 0)::DOUBLE AS training_time,
         additional_info.config_rgb AS rgb, additional_info.config_downsample AS downsample,
         additional_info.feature_count AS feature_count
  FROM (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY model_name) = 1)) WHERE mae IS NOT NULL AND NOT isnan(mae) AND mae <= 5),
tot AS (SELECT count(*) AS total FROM r),
kv AS (SELECT run_id, mae, unnest(map_keys(params)) AS param, unnest(map_values(params)) AS value FROM r),
x AS (SELECT run_id, mae, param,
             CASE WHEN lower(trim(value)) = 'true' THEN 1.0::DOUBLE WHEN lower(trim(value)) = 'false' THEN 0.0::DOUBLE
                  WHEN regexp_full_match(trim(value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(value) AS DOUBLE) END AS x
      FROM kv
      UNION ALL SELECT run_id, mae, 'rgb', CAST(rgb AS DOUBLE) FROM r
      UNION ALL SELECT run_id, mae, 'downsample', CAST(downsample AS DOUBLE) FROM r),
s AS (SELECT param, count(x) AS n, count(*) AS rows_, var_pop(x) AS vx, var_pop(CASE WHEN x IS NOT NULL THEN mae END) AS vy,
             covar_pop(mae, x) AS cxy, avg(CASE WHEN x IS NOT NULL THEN mae END) AS my, avg(x) AS mx
      FROM x GROUP BY param),
k AS (SELECT s.*, CASE WHEN vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS r
      FROM s, tot WHERE n = total AND rows_ = total AND total > 5),
rk AS (SELECT *, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, param) AS INTEGER) AS rank FROM k)
SELECT param, n, r, rank,
       CASE WHEN rank <= 6 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN rank <= 6 AND vx > 0 THEN my - cxy / vx * mx END AS intercept
FROM rk
