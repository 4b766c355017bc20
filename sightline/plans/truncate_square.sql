-- The first floor(sqrt(L))^2 values of each flat pixel vector.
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
s AS (SELECT split, id, pixels, CAST(floor(sqrt(len(pixels))) AS INTEGER) AS side FROM img)
SELECT split, id, side, list_slice(pixels, 1, side * side) AS "values" FROM s
