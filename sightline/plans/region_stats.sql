-- Mean, population std, mean zero-border Sobel magnitude and IQR of each cell of a 3x3 grid over ingest gray planes.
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
px AS (SELECT split, id, height AS h, width AS w, gray, unnest(range(height * width)) AS k FROM g),
pos AS (SELECT split, id, h, w, gray, k // w AS y, k % w AS x, gray[k + 1] AS v FROM px),
grad AS (SELECT split, id, h, w, y, x, v,
                sqrt(power(1 * ((CASE WHEN y + (-1) BETWEEN 0 AND h - 1 AND x + (1) BETWEEN 0 AND w - 1 THEN gray[(y + (-1)) * w + x + (1) + 1] ELSE 0 END) - (CASE WHEN y + (-1) BETWEEN 0 AND h - 1 AND x + (-1) BETWEEN 0 AND w - 1 THEN gray[(y + (-1)) * w + x + (-1) + 1] ELSE 0 END)) + 2 * ((CASE WHEN y + (0) BETWEEN 0 AND h - 1 AND x + (1) BETWEEN 0 AND w - 1 THEN gray[(y + (0)) * w + x + (1) + 1] ELSE 0 END) - (CASE WHEN y + (0) BETWEEN 0 AND h - 1 AND x + (-1) BETWEEN 0 AND w - 1 THEN gray[(y + (0)) * w + x + (-1) + 1] ELSE 0 END)) + 1 * ((CASE WHEN y + (1) BETWEEN 0 AND h - 1 AND x + (1) BETWEEN 0 AND w - 1 THEN gray[(y + (1)) * w + x + (1) + 1] ELSE 0 END) - (CASE WHEN y + (1) BETWEEN 0 AND h - 1 AND x + (-1) BETWEEN 0 AND w - 1 THEN gray[(y + (1)) * w + x + (-1) + 1] ELSE 0 END)), 2) + power(1 * ((CASE WHEN y + (1) BETWEEN 0 AND h - 1 AND x + (-1) BETWEEN 0 AND w - 1 THEN gray[(y + (1)) * w + x + (-1) + 1] ELSE 0 END) - (CASE WHEN y + (-1) BETWEEN 0 AND h - 1 AND x + (-1) BETWEEN 0 AND w - 1 THEN gray[(y + (-1)) * w + x + (-1) + 1] ELSE 0 END)) + 2 * ((CASE WHEN y + (1) BETWEEN 0 AND h - 1 AND x + (0) BETWEEN 0 AND w - 1 THEN gray[(y + (1)) * w + x + (0) + 1] ELSE 0 END) - (CASE WHEN y + (-1) BETWEEN 0 AND h - 1 AND x + (0) BETWEEN 0 AND w - 1 THEN gray[(y + (-1)) * w + x + (0) + 1] ELSE 0 END)) + 1 * ((CASE WHEN y + (1) BETWEEN 0 AND h - 1 AND x + (1) BETWEEN 0 AND w - 1 THEN gray[(y + (1)) * w + x + (1) + 1] ELSE 0 END) - (CASE WHEN y + (-1) BETWEEN 0 AND h - 1 AND x + (1) BETWEEN 0 AND w - 1 THEN gray[(y + (-1)) * w + x + (1) + 1] ELSE 0 END)), 2)) AS m
         FROM pos),
cell AS (SELECT split, id, y // (h // 3) AS cy, x // (w // 3) AS cx, v, m FROM grad),
st AS (SELECT split, id, cy * 3 + cx AS c,
              [avg(v), stddev_pop(v), avg(m), quantile_cont(v, 0.75) - quantile_cont(v, 0.25)] AS s
       FROM cell WHERE cy < 3 AND cx < 3 GROUP BY split, id, cy, cx)
SELECT split, id, flatten(list(s ORDER BY c)) AS features FROM st GROUP BY split, id
