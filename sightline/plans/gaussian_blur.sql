-- Separable Gaussian blur (sigma 1) of unit-range gray planes, rows then columns, edge pixels repeated.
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
u AS (SELECT split, id, height AS h, width AS w,
             CASE WHEN list_max(gray) > 1 THEN list_transform(gray, lambda v: least(greatest(v / 255.0, 0.0), 1.0))
                  ELSE list_transform(gray, lambda v: least(greatest(v, 0.0), 1.0)) END AS gray FROM g),
-- sigma 1: radius floor(4 * 1 + 0.5) = 4, weights exp(-k^2 / 2) for k = -4..4, normalised
e AS (SELECT list_transform(range(-4, 5), lambda k: exp(-(k * k) / 2.0)) AS e),
wts AS (SELECT list_transform(e, lambda v: v / list_sum(e)) AS wt FROM e),
r1 AS (SELECT split, id, h, w, list_transform(range(h * w), lambda k: list_sum(list_transform(range(9), lambda t:
          wt[t + 1] * gray[(k // w) * w + least(greatest((k % w) + t - 4, 0), w - 1) + 1]))) AS gray FROM u, wts),
b AS (SELECT split, id, h, w, list_transform(range(h * w), lambda k: list_sum(list_transform(range(9), lambda t:
          wt[t + 1] * gray[least(greatest((k // w) + t - 4, 0), h - 1) * w + (k % w) + 1]))) AS gray FROM r1, wts)
SELECT split, id, gray AS plane FROM b
