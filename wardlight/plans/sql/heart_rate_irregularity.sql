WITH instants AS (
    SELECT patient_id, device_id, event_time, slot_start, avg(heart_rate) AS rate
    FROM usable_readings
    WHERE heart_rate IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT *, rate - lag(rate) OVER in_order AS change
    FROM instants
    WINDOW in_order AS (PARTITION BY patient_id, device_id ORDER BY event_time)
    QUALIFY event_time <= lag(event_time) OVER in_order + INTERVAL 90 SECOND
)
SELECT patient_id, device_id, slot_start, count(*) AS pair_count, sqrt(avg(change * change)) AS rms_change,
    count(*) FILTER (abs(change) > 15) AS jump_count, jump_count > pair_count / 2 AS is_irregular
FROM pairs
GROUP BY patient_id, device_id, slot_start
HAVING pair_count >= 4
