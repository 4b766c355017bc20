-- Side and colour mode of every clean image from its flat length alone.
WITH f AS (SELECT split, id, CAST(height * width * CASE WHEN n_channels = 1 THEN 1 ELSE 3 END AS INTEGER) AS n
           FROM (SELECT origin, height, width, n_channels, data,
         regexp_extract(origin, '/([^/]+)_images/[^/]*$', 1) AS split,
         regexp_replace(regexp_extract(origin, '([^/]*)$', 1), '\.png$', '') AS id,
         ends_with(origin, '.png') AND height > 0 AND width > 0 AND n_channels IN (1, 3, 4)
           AND data IS NOT NULL AND octet_length(data) > 0 AND octet_length(data) = height * width * n_channels AS usable
  FROM photo_files) WHERE usable),
s AS (SELECT *, CAST(floor(sqrt(n / 3.0)) AS INTEGER) AS cs, CAST(floor(sqrt(n)) AS INTEGER) AS gs FROM f),
t AS (SELECT *, n > 0 AND n = 3 * cs * cs AS colour FROM s)
SELECT split, id, n AS n_values,
       CASE WHEN colour THEN cs WHEN gs * gs = n THEN gs END AS side,
       CASE WHEN colour THEN 3 WHEN gs * gs = n THEN 1 END AS channels,
       colour OR gs * gs = n AS accepted
FROM t
