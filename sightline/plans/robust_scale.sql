-- Pooled gray vectors centred per position on the train rows' median and divided by their IQR (0 counts as 1).
WITH f AS (SELECT regexp_extract(origin, '/([^/]+)_images/[^/]*$', 1) AS split,
                  regexp_replace(regexp_extract(origin, '([^/]*)$', 1), '\.png$', '') AS id,
                  height, width, n_channels, CASE WHEN n_channels = 1 THEN 1 ELSE 3 END AS channels, hex(data) AS h
           FROM photo_files
           WHERE ends_with(origin, '.png') AND height > 0 AND width > 0 AND n_channels IN (1, 3, 4)
             AND data IS NOT NULL AND octet_length(data) > 0 AND octet_length(data) = height * width * n_channels),
img AS (SELECT split, id, height, width, channels,
       list_transform(range(height * width * channels), lambda j:
         CAST(CAST('0x' || substr(h, CAST(2 * ((j // channels) * n_channels + CASE WHEN channels = 3 THEN 2 - j % channels ELSE 0 END) + 1 AS INTEGER), 2) AS INTEGER) AS DOUBLE)) AS pixels
FROM f),
raw AS (SELECT DISTINCT split, id, distance FROM distance_labels),
  c AS (SELECT split, regexp_replace(id, '^\s+|\s+$', '', 'g') AS id, regexp_replace(distance, '^\s+|\s+$', '', 'g') AS t FROM raw),
  v AS (SELECT split, id, CASE WHEN t IS NOT NULL AND regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)') THEN CAST(t AS DOUBLE) END AS label FROM c),
  ok AS (SELECT * FROM v WHERE label IS NOT NULL AND NOT isnan(label) AND label > 0 AND label < 'inf'::DOUBLE),
  k AS (SELECT split, id, count(DISTINCT label) AS nv, min(label) AS label FROM ok GROUP BY ALL),
  lab AS (SELECT split, id, label FROM k WHERE nv = 1),
li AS (SELECT img.split, img.id, height, width, channels, pixels, label
FROM img JOIN lab ON img.split = lab.split AND img.id = lab.id),
g AS (SELECT split, id, label, height, width,
             CASE WHEN channels = 1 THEN pixels
                  ELSE list_transform(range(height * width), lambda p:
                         floor((19595 * pixels[3 * p + 1] + 38470 * pixels[3 * p + 2] + 7471 * pixels[3 * p + 3] + 32768) / 65536.0)) END AS gray
      FROM li),
common AS (SELECT len(gray) AS n FROM g GROUP BY len(gray) ORDER BY count(*) DESC, len(gray) DESC LIMIT 1),
p AS (SELECT split, id, label, height AS side, gray, 4 AS f, height // 4 AS t FROM g, common WHERE len(gray) = common.n AND height = width),
vec AS (SELECT split, id, label,
               CASE WHEN side <= t THEN gray
                    ELSE list_transform(range(t * t), lambda o:
                           list_avg(list_transform(range(f * f), lambda q:
                             gray[((o // t) * f + q // f) * side + (o % t) * f + q % f + 1]))) END AS x
        FROM p),
cells AS (SELECT unnest(range(len(x))) AS j, unnest(x) AS v FROM vec WHERE split = 'train'),
st AS (SELECT j, quantile_cont(v, 0.5) AS c,
                  CASE WHEN quantile_cont(v, 0.75) - quantile_cont(v, 0.25) = 0 THEN 1.0
                       ELSE quantile_cont(v, 0.75) - quantile_cont(v, 0.25) END AS s FROM cells GROUP BY j),
fit AS (SELECT list(c ORDER BY j) AS c, list(s ORDER BY j) AS s FROM st)
SELECT split, id, list_transform(range(len(x)), lambda j: (x[j + 1] - c[j + 1]) / s[j + 1]) AS features FROM vec, fit
