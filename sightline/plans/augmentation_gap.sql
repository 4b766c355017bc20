-- Per run: error on originals of keyed half A against error on altered copies of the other half.
WITH r AS (SELECT run_id, id, copy, fold, label, prediction, prediction - label AS error, abs(prediction - label) AS abs_error
  FROM (SELECT DISTINCT run_id, id, copy, fold, label, prediction FROM scored_images)
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)),
t AS (SELECT *, (('0x' || substr(md5('42:' || id || ':0:half'), 1, 8))::BIGINT / 4294967296::DOUBLE) < 0.5 AS a FROM r),
s AS (SELECT run_id,
             avg(CASE WHEN copy = 0 AND a THEN abs_error END) AS original_mae,
             avg(CASE WHEN copy = 0 AND a THEN error * error END) AS omse,
             var_pop(CASE WHEN copy = 0 AND a THEN label END) AS ovar,
             avg(CASE WHEN copy > 0 AND NOT a THEN abs_error END) AS augmented_mae,
             avg(CASE WHEN copy > 0 AND NOT a THEN error * error END) AS amse,
             var_pop(CASE WHEN copy > 0 AND NOT a THEN label END) AS avar
      FROM t GROUP BY run_id)
SELECT run_id, original_mae, CASE WHEN ovar > 0 THEN 1 - omse / ovar END AS original_r2,
       augmented_mae, CASE WHEN avar > 0 THEN 1 - amse / avar END AS augmented_r2,
       original_mae - augmented_mae AS gap,
       coalesce(100 * abs(original_mae - augmented_mae) > 2, false) AS flagged
FROM s
