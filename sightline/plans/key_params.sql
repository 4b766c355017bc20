-- Each run's key parameters by model family, plus its other parameters where five or fewer exist or none matched.
WITH r AS (SELECT run_id, coalesce(additional_info.model_type, 'Unknown') AS model_type,
                  coalesce(parameters, model_params, MAP {}::MAP(VARCHAR, VARCHAR)) AS params
           FROM (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY model_name) = 1)),
f AS (SELECT *, CASE WHEN contains(model_type, 'XGBoost') THEN 'XGBoost' WHEN contains(model_type, 'LightGBM') THEN 'LightGBM'
                     WHEN contains(model_type, 'RandomForest') THEN 'RandomForest' WHEN contains(model_type, 'SVR') THEN 'SVR'
                     WHEN contains(model_type, 'HistGradient') THEN 'HistGradient' ELSE 'Generic' END AS family FROM r),
names AS (SELECT * FROM (VALUES
   ('XGBoost', ['n_estimators', 'max_depth', 'learning_rate', 'subsample', 'colsample_bytree']),
   ('LightGBM', ['n_estimators', 'num_leaves', 'learning_rate', 'max_depth', 'feature_fraction']),
   ('RandomForest', ['n_estimators', 'max_depth', 'min_samples_split', 'min_samples_leaf']),
   ('SVR', ['C', 'gamma', 'epsilon', 'kernel']),
   ('HistGradient', ['max_iter', 'learning_rate', 'max_leaf_nodes', 'l2_regularization']),
   ('Generic', ['n_estimators', 'max_depth', 'learning_rate'])) t(family, keys)),
l AS (SELECT f.run_id, f.family, f.params, unnest(names.keys) AS param FROM f JOIN names USING (family)),
k AS (SELECT run_id, family, param, coalesce(params[param], params['regressor__' || param]) AS value,
             CASE WHEN params[param] IS NOT NULL THEN param ELSE 'regressor__' || param END AS used FROM l),
kept AS (SELECT * FROM k WHERE value IS NOT NULL),
u AS (SELECT run_id, list(used) AS used FROM kept GROUP BY run_id),
o AS (SELECT f.run_id, f.family, unnest(map_keys(f.params)) AS param, unnest(map_values(f.params)) AS value, u.used
      FROM f LEFT JOIN u USING (run_id) WHERE cardinality(f.params) <= 5 OR u.used IS NULL)
SELECT run_id, family, param, value, true AS is_key FROM kept
UNION ALL
SELECT run_id, family, param, value, false FROM o WHERE used IS NULL OR NOT list_contains(used, param)
