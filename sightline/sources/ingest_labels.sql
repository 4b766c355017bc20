-- One clean distance per (split, id): unparseable, non-positive and conflicting rows left out.
WITH raw AS (SELECT DISTINCT split, id, distance FROM distance_labels),
  c AS (SELECT split, regexp_replace(id, '^\s+|\s+$', '', 'g') AS id, regexp_replace(distance, '^\s+|\s+$', '', 'g') AS t FROM raw),
  v AS (SELECT split, id, CASE WHEN t IS NOT NULL AND regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)') THEN CAST(t AS DOUBLE) END AS label FROM c),
  ok AS (SELECT * FROM v WHERE label IS NOT NULL AND NOT isnan(label) AND label > 0 AND label < 'inf'::DOUBLE),
  k AS (SELECT split, id, count(DISTINCT label) AS nv, min(label) AS label FROM ok GROUP BY ALL)
  SELECT split, id, label FROM k WHERE nv = 1
