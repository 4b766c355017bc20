-- Five near-equal keyed folds of labelled train images; the first N mod 5 folds hold one more.
WITH ids AS (SELECT DISTINCT l.id FROM (WITH raw AS (SELECT DISTINCT split, id, distance FROM distance_labels),
  c AS (SELECT split, regexp_replace(id, '^\s+|\s+$', '', 'g') AS id, regexp_replace(distance, '^\s+|\s+$', '', 'g') AS t FROM raw),
  v AS (SELECT split, id, CASE WHEN t IS NOT NULL AND regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)') THEN CAST(t AS DOUBLE) END AS label FROM c),
  ok AS (SELECT * FROM v WHERE label IS NOT NULL AND NOT isnan(label) AND label > 0 AND label < 'inf'::DOUBLE),
  k AS (SELECT split, id, count(DISTINCT label) AS nv, min(label) AS label FROM ok GROUP BY ALL)
  SELECT split, id, label FROM k WHERE nv = 1) l JOIN (SELECT origin, height, width, n_channels, data,
         regexp_extract(origin, '/([^/]+)_images/[^/]*$', 1) AS split,
         regexp_replace(regexp_extract(origin, '([^/]*)$', 1), '\.png$', '') AS id,
         ends_with(origin, '.png') AND height > 0 AND width > 0 AND n_channels IN (1, 3, 4)
           AND data IS NOT NULL AND octet_length(data) > 0 AND octet_length(data) = height * width * n_channels AS usable
  FROM photo_files) f ON f.usable AND f.split = l.split AND f.id = l.id WHERE l.split = 'train'),
o AS (SELECT id, row_number() OVER (ORDER BY (('0x' || substr(md5('42:' || id || ':0:fold'), 1, 8))::BIGINT / 4294967296::DOUBLE), id) - 1 AS pos, count(*) OVER () AS n FROM ids),
q AS (SELECT *, n // 5 AS q, n % 5 AS r FROM o)
SELECT id, CAST(CASE WHEN pos < r * (q + 1) THEN pos // (q + 1) ELSE r + (pos - r * (q + 1)) // q END AS INTEGER) AS fold FROM q
