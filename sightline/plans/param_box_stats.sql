-- Per trainer, categorical parameter and value: quartiles and whiskers of successful trial MAE.
WITH k AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) AS logged_at,
    row_number() OVER (PARTITION BY search_id, iteration ORDER BY coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) NULLS LAST, mae, training_time, phase) AS rn
    FROM (SELECT lower(trim(trainer)) AS trainer, search_id, iteration, timestamp, config.load_rgb AS load_rgb,
         config.downsample_factor AS downsample_factor, config.model_params AS model_params, mae, r2, training_time, phase
  FROM trial_log)) WHERE rn = 1) WHERE mae < 999),
kv AS (SELECT trainer, mae, unnest(map_keys(model_params)) AS param, unnest(map_values(model_params)) AS value FROM k),
v AS (SELECT *, regexp_full_match(trim(value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS num FROM kv WHERE value IS NOT NULL),
cat AS (SELECT trainer, param FROM v GROUP BY ALL HAVING count(*) FILTER (WHERE NOT num) > 0),
c AS (SELECT v.* FROM v JOIN cat USING (trainer, param)),
q AS (SELECT trainer, param, value, count(*) AS n, quantile_cont(mae, 0.25) AS q1, quantile_cont(mae, 0.5) AS median,
             quantile_cont(mae, 0.75) AS q3 FROM c GROUP BY ALL)
SELECT q.trainer, q.param, q.value, q.n, q.q1, q.median, q.q3,
       min(c.mae) FILTER (WHERE c.mae >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
       max(c.mae) FILTER (WHERE c.mae <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker
FROM q JOIN c USING (trainer, param, value) GROUP BY ALL
