-- Per trainer and configuration (canonical JSON): tries, successes and best MAE.
WITH f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) AS logged_at,
    row_number() OVER (PARTITION BY search_id, iteration ORDER BY coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) NULLS LAST, mae, training_time, phase) AS rn
    FROM (SELECT lower(trim(trainer)) AS trainer, search_id, iteration, timestamp, config.load_rgb AS load_rgb,
         config.downsample_factor AS downsample_factor, config.model_params AS model_params, mae, r2, training_time, phase
  FROM trial_log)) WHERE rn = 1),
e AS (SELECT *, unnest(CASE WHEN model_params IS NULL OR cardinality(model_params) = 0 THEN [NULL]
                            ELSE map_keys(model_params) END) AS k FROM f),
j AS (SELECT trainer, search_id, iteration, mae, downsample_factor, load_rgb, model_params,
             string_agg(to_json(k) || ':' || coalesce(to_json(model_params[k]), 'null'), ',' ORDER BY k) AS body
      FROM e GROUP BY ALL),
c AS (SELECT *, '{"downsample_factor":' || coalesce(CAST(downsample_factor AS VARCHAR), 'null')
                || ',"load_rgb":' || coalesce(lower(CAST(load_rgb AS VARCHAR)), 'null')
                || ',"model_params":' || CASE WHEN model_params IS NULL THEN 'null' ELSE '{' || coalesce(body, '') || '}' END
                || '}' AS config_key FROM j)
SELECT trainer, config_key, count(*) AS tries, count(*) FILTER (WHERE mae < 999) AS successes,
       min(mae) FILTER (WHERE mae < 999) AS best_mae
FROM c GROUP BY ALL
