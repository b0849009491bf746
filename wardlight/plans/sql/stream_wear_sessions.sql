WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY patient_id, device_id ORDER BY event_time)
        + INTERVAL 5 MINUTE AS starts_anew
    FROM valid_readings
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY patient_id, device_id ORDER BY event_time) AS session
    FROM gaps
)
SELECT patient_id, device_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS reading_count,
    max(event_time) + INTERVAL 5 MINUTE < (SELECT max(landed_at) FROM parsed_readings) AS signal_lost
FROM numbered
GROUP BY patient_id, device_id, session
