-- Labelled samples whose five fields all parse as plain floats, light renamed, label from the file.
WITH parsed AS (
    SELECT sample_id,
           CASE source_file WHEN 'positive.csv' THEN 1 WHEN 'negative.csv' THEN 0 END AS occupancy,
           CASE WHEN regexp_full_match(trim(temperature, E' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i)[+-]?(nan|inf|infinity)')
                THEN TRY_CAST(trim(temperature, E' \t\n\r') AS DOUBLE) END AS temperature,
           CASE WHEN regexp_full_match(trim(humidity, E' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i)[+-]?(nan|inf|infinity)')
                THEN TRY_CAST(trim(humidity, E' \t\n\r') AS DOUBLE) END AS humidity,
           CASE WHEN regexp_full_match(trim(humidity_ratio, E' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i)[+-]?(nan|inf|infinity)')
                THEN TRY_CAST(trim(humidity_ratio, E' \t\n\r') AS DOUBLE) END AS humidity_ratio,
           CASE WHEN regexp_full_match(trim(light, E' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i)[+-]?(nan|inf|infinity)')
                THEN TRY_CAST(trim(light, E' \t\n\r') AS DOUBLE) END AS light_level,
           CASE WHEN regexp_full_match(trim(co2, E' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i)[+-]?(nan|inf|infinity)')
                THEN TRY_CAST(trim(co2, E' \t\n\r') AS DOUBLE) END AS co2
    FROM labelled_samples
)
SELECT sample_id, temperature, humidity, humidity_ratio, light_level, co2, CAST(occupancy AS INTEGER) AS occupancy
FROM parsed
WHERE occupancy IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
  AND humidity_ratio IS NOT NULL AND light_level IS NOT NULL AND co2 IS NOT NULL
