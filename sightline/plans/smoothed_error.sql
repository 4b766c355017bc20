-- Per run: absolute error ordered by label, smoothed by a Gaussian over rank with mirrored ends.
WITH r AS (SELECT * FROM (SELECT run_id, id, copy, fold, label, prediction, prediction - label AS error, abs(prediction - label) AS abs_error
  FROM (SELECT DISTINCT run_id, id, copy, fold, label, prediction FROM scored_images)
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)) WHERE copy = 0),
o AS (SELECT run_id, label, abs_error,
             row_number() OVER (PARTITION BY run_id ORDER BY label, id, fold NULLS FIRST, abs_error) - 1 AS rank,
             count(*) OVER (PARTITION BY run_id) AS n FROM r),
p AS (SELECT DISTINCT run_id, n, greatest(10, n // 50)::DOUBLE AS sigma,
             CAST(floor(4 * greatest(10, n // 50) + 0.5) AS BIGINT) AS rad FROM o),
k AS (SELECT o.run_id, o.rank, p.n, p.sigma, unnest(range(-p.rad, p.rad + 1)) AS k FROM o JOIN p USING (run_id)),
m AS (SELECT *, ((rank + k) % (2 * n) + 2 * n) % (2 * n) AS j0 FROM k),
mm AS (SELECT *, CASE WHEN j0 >= n THEN 2 * n - 1 - j0 ELSE j0 END AS j,
              exp(-(k * k) / (2 * sigma * sigma)) AS w FROM m),
s AS (SELECT mm.run_id, mm.rank, sum(mm.w * o.abs_error) / sum(mm.w) AS smoothed
      FROM mm JOIN o ON o.run_id = mm.run_id AND o.rank = mm.j GROUP BY ALL)
SELECT o.run_id, o.rank, o.label, o.abs_error, s.smoothed FROM o JOIN s USING (run_id, rank)
