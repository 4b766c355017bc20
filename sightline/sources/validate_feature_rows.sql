-- Status of every image file against the most frequent width of decodable png files.
WITH f AS (SELECT origin, height, width, n_channels, data,
         regexp_extract(origin, '/([^/]+)_images/[^/]*$', 1) AS split,
         regexp_replace(regexp_extract(origin, '([^/]*)$', 1), '\.png$', '') AS id,
         ends_with(origin, '.png') AND height > 0 AND width > 0 AND n_channels IN (1, 3, 4)
           AND data IS NOT NULL AND octet_length(data) > 0 AND octet_length(data) = height * width * n_channels AS usable
  FROM photo_files),
s AS (SELECT *, CAST(height * width * n_channels AS BIGINT) AS product, ends_with(origin, '.png') AS png,
             (height <= 0 OR data IS NULL OR octet_length(data) = 0) AS failed FROM f),
m AS (SELECT product AS expected FROM s WHERE png AND NOT failed GROUP BY product ORDER BY count(*) DESC, product DESC LIMIT 1)
SELECT origin, split, id, CAST(coalesce(octet_length(data), 0) AS BIGINT) AS n_values,
       CASE WHEN NOT png THEN 'not_image' WHEN failed THEN 'failed'
            WHEN octet_length(data) <> product THEN 'bad_length'
            WHEN product <> (SELECT expected FROM m) THEN 'wrong_width' ELSE 'ok' END AS status
FROM s
