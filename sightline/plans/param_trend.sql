-- Per trainer and numeric search parameter: least-squares line of valid trial MAE against it.
WITH k AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) AS logged_at,
    row_number() OVER (PARTITION BY search_id, iteration ORDER BY coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) NULLS LAST, mae, training_time, phase) AS rn
    FROM (SELECT lower(trim(trainer)) AS trainer, search_id, iteration, timestamp, config.load_rgb AS load_rgb,
         config.downsample_factor AS downsample_factor, config.model_params AS model_params, mae, r2, training_time, phase
  FROM trial_log)) WHERE rn = 1) WHERE mae < 999 AND mae <= 10),
c AS (SELECT trainer, count(*) AS trials FROM k GROUP BY trainer HAVING count(*) >= 5),
kv AS (SELECT trainer, mae, unnest(map_keys(model_params)) AS param, unnest(map_values(model_params)) AS value FROM k),
x AS (SELECT *, CASE WHEN regexp_full_match(trim(value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(value) AS DOUBLE) END AS x FROM kv),
y AS (SELECT *, (trim(value) = 'None' OR x = -1) AS missing FROM x),
pk AS (SELECT trainer, param,
              count(*) FILTER (WHERE x IS NULL AND trim(value) <> 'None') AS text_,
              count(*) FILTER (WHERE x IS NOT NULL) AS numeric_,
              count(*) FILTER (WHERE x IS NOT NULL AND NOT missing) AS usable
       FROM y GROUP BY ALL),
fit AS (SELECT trainer, param, count(*) AS n, covar_pop(mae, x) AS cxy, var_pop(x) AS vx, avg(mae) AS my, avg(x) AS mx
        FROM y WHERE x IS NOT NULL AND NOT missing GROUP BY ALL)
SELECT fit.trainer, fit.param, fit.n,
       CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 THEN my - cxy / vx * mx END AS intercept
FROM fit JOIN pk USING (trainer, param) JOIN c USING (trainer)
WHERE text_ = 0 AND numeric_ > 0 AND CASE WHEN fit.trainer = 'rf' THEN fit.n > 2 ELSE usable = trials END
