-- The 200 pixel offsets with the smallest keyed md5 numbers (seed 42), taken from every gray image of the common length.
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
common AS (SELECT len(gray) AS n FROM g GROUP BY len(gray) ORDER BY count(*) DESC, len(gray) DESC LIMIT 1),
offsets AS (SELECT o, CAST(CAST('0x' || substr(md5('42:' || o || ':0:pixel'), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0 AS u
            FROM common, range(common.n) AS r(o)),
pos AS (SELECT list(o ORDER BY u, o)[1:200] AS pos FROM offsets)
SELECT split, id, list_transform(pos, lambda o: gray[o + 1]) AS sampled FROM g, common, pos WHERE len(gray) = common.n
