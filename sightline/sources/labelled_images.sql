-- Clean labels attached to their decoded images by exact (split, id); labels without an image drop out.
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
  lab AS (SELECT split, id, label FROM k WHERE nv = 1)
SELECT img.split, img.id, height, width, channels, pixels, label
FROM img JOIN lab ON img.split = lab.split AND img.id = lab.id
