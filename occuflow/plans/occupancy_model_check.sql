-- The stand-in rule against the labelled samples, as a confusion matrix.
SELECT occupancy AS actual,
       CAST(CASE WHEN light_level + co2 / 4 >= 400 THEN 1 ELSE 0 END AS INTEGER) AS predicted,
       count(*) AS samples
FROM labelled_samples_scan
GROUP BY ALL
