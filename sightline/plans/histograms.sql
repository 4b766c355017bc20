-- Per run and series: 30 equal-width bins over the series' own range, empty bins included.
WITH r AS (SELECT * FROM (SELECT run_id, id, copy, fold, label, prediction, prediction - label AS error, abs(prediction - label) AS abs_error
  FROM (SELECT DISTINCT run_id, id, copy, fold, label, prediction FROM scored_images)
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)) WHERE copy = 0),
s AS (SELECT run_id, 'error' AS series, error AS v FROM r
      UNION ALL SELECT run_id, 'label', label FROM r
      UNION ALL SELECT run_id, 'prediction', prediction FROM r),
rg AS (SELECT run_id, series,
              CASE WHEN min(v) = max(v) THEN min(v) - 0.5::DOUBLE ELSE min(v) END AS lo,
              CASE WHEN min(v) = max(v) THEN max(v) + 0.5::DOUBLE ELSE max(v) END AS hi
       FROM s GROUP BY ALL),
w AS (SELECT *, (hi - lo) / 30::DOUBLE AS w FROM rg),
b AS (SELECT s.run_id, s.series, least(CAST(floor((v - lo) / w) AS INTEGER), 29) AS bin
      FROM s JOIN w USING (run_id, series)),
c AS (SELECT run_id, series, bin, count(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT w.*, CAST(t.range AS INTEGER) AS bin FROM w CROSS JOIN range(0, 30) t)
SELECT g.run_id, g.series, g.bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
       coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c USING (run_id, series, bin)
