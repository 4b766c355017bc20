-- Hue, saturation, value and the U, Vd colour differences of unit-range colour images, one row per plane.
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
c AS (SELECT split, id, height * width AS n,
             CASE WHEN list_max(pixels) > 1 THEN list_transform(pixels, lambda v: least(greatest(v / 255.0, 0.0), 1.0))
                  ELSE list_transform(pixels, lambda v: least(greatest(v, 0.0), 1.0)) END AS x
      FROM img WHERE channels = 3),
px AS (SELECT split, id, list_transform(range(n), lambda p: {'r': x[3 * p + 1], 'g': x[3 * p + 2], 'b': x[3 * p + 3]}) AS rgb FROM c),
hsv AS (SELECT split, id, list_transform(rgb, lambda q: {'r': q.r, 'g': q.g, 'b': q.b,
                 'mx': greatest(q.r, q.g, q.b), 'mn': least(q.r, q.g, q.b), 'y': q.r * 0.299 + q.g * 0.587 + q.b * 0.114}) AS q
        FROM px)
SELECT split, id, 'H' AS plane_name, list_transform(q, lambda e: CASE WHEN e.mx - e.mn = 0 THEN 0.0
         WHEN e.mx = e.r THEN ((((e.g - e.b) / (e.mx - e.mn)) % 6.0) + 6.0) % 6.0
         WHEN e.mx = e.g THEN (e.b - e.r) / (e.mx - e.mn) + 2.0
         ELSE (e.r - e.g) / (e.mx - e.mn) + 4.0 END / 6.0) AS plane FROM hsv
UNION ALL SELECT split, id, 'S', list_transform(q, lambda e: CASE WHEN e.mx = 0 THEN 0.0 ELSE (e.mx - e.mn) / e.mx END) FROM hsv
UNION ALL SELECT split, id, 'V', list_transform(q, lambda e: e.mx) FROM hsv
UNION ALL SELECT split, id, 'U', list_transform(q, lambda e: (e.b - e.y) * 0.492) FROM hsv
UNION ALL SELECT split, id, 'Vd', list_transform(q, lambda e: (e.r - e.y) * 0.877) FROM hsv
