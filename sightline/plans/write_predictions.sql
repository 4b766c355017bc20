-- Submission rows of the lowest run id that has test predictions: mean prediction per id.
WITH r AS (SELECT min(run_id) AS run_id FROM scored_images WHERE copy = 0 AND label IS NULL)
SELECT id AS "ID", avg(prediction) AS "Distance"
FROM scored_images JOIN r USING (run_id)
WHERE copy = 0 AND label IS NULL AND prediction IS NOT NULL AND NOT isnan(prediction)
GROUP BY id
