-- Repeated deliveries of byte-identical payloads per topic and gateway key.
SELECT topic,
       decode(key) AS key_text,
       count(*) AS repeated_payloads,
       sum(copies - 1) AS extra_copies
FROM (
    SELECT topic, key, value, count(*) AS copies
    FROM sensor_messages
    WHERE key IS NOT NULL AND value IS NOT NULL
    GROUP BY topic, key, value
    HAVING count(*) > 1
) AS payload_groups
GROUP BY topic, key
