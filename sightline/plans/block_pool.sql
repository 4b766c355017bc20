-- Gray images shrunk by the mean of non-overlapping 4x4 blocks (cropped to the top-left whole blocks).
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
g AS (SELECT split, id, height, width,
             CASE WHEN channels = 1 THEN pixels
                  ELSE list_transform(range(height * width), lambda p:
                         floor((19595 * pixels[3 * p + 1] + 38470 * pixels[3 * p + 2] + 7471 * pixels[3 * p + 3] + 32768) / 65536.0)) END AS gray
      FROM img),
p AS (SELECT split, id, height AS side, gray, 4 AS f, height // 4 AS t FROM g WHERE height = width),
pooled AS (SELECT split, id, CASE WHEN side <= t THEN side ELSE t END AS side,
                  CASE WHEN side <= t THEN gray
                       ELSE list_transform(range(t * t), lambda o:
                              list_avg(list_transform(range(f * f), lambda q:
                                gray[((o // t) * f + q // f) * side + (o % t) * f + q % f + 1]))) END AS pooled
           FROM p)
SELECT split, id, side, pooled FROM pooled
