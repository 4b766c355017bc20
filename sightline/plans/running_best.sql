-- Per trial: the best earlier successful MAE of its search and the gain over it.
WITH f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) AS logged_at,
    row_number() OVER (PARTITION BY search_id, iteration ORDER BY coalesce(try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%S')) NULLS LAST, mae, training_time, phase) AS rn
    FROM (SELECT lower(trim(trainer)) AS trainer, search_id, iteration, timestamp, config.load_rgb AS load_rgb,
         config.downsample_factor AS downsample_factor, config.model_params AS model_params, mae, r2, training_time, phase
  FROM trial_log)) WHERE rn = 1),
p AS (SELECT search_id, iteration, mae,
             min(CASE WHEN mae < 999 THEN mae END) OVER (PARTITION BY search_id ORDER BY iteration
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_best FROM f),
i AS (SELECT *, mae < 999 AND (prior_best IS NULL OR mae < prior_best) AS improved FROM p),
g AS (SELECT *, CASE WHEN improved AND prior_best IS NOT NULL THEN prior_best - mae ELSE 0 END AS gain FROM i)
SELECT search_id, iteration, mae, prior_best, improved, gain,
       CASE WHEN gain = 0 THEN 0 ELSE 100 * gain / prior_best END AS gain_pct
FROM g
