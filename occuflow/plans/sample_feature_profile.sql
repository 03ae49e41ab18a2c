-- Count, mean, sample standard deviation, min and max of each feature per class.
WITH stacked AS (
    SELECT occupancy, 'temperature' AS feature, temperature AS x FROM labelled_samples_scan
    UNION ALL SELECT occupancy, 'humidity', humidity FROM labelled_samples_scan
    UNION ALL SELECT occupancy, 'humidity_ratio', humidity_ratio FROM labelled_samples_scan
    UNION ALL SELECT occupancy, 'light_level', light_level FROM labelled_samples_scan
    UNION ALL SELECT occupancy, 'co2', co2 FROM labelled_samples_scan
)
SELECT occupancy, feature, count(*) AS samples, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min, max(x) AS max
FROM stacked
GROUP BY occupancy, feature
