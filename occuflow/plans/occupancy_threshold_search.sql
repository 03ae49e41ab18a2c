-- The stand-in score cut-off with the best accuracy on the labelled samples (ties to the smallest).
WITH scored AS (
    SELECT light_level + co2 / 4 AS score, occupancy FROM labelled_samples_scan
), candidates AS (
    SELECT DISTINCT score AS threshold FROM scored
)
SELECT c.threshold,
       avg(CASE WHEN (s.score >= c.threshold) = (s.occupancy = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) AS samples
FROM candidates c, scored s
GROUP BY c.threshold
ORDER BY accuracy DESC, c.threshold
LIMIT 1
