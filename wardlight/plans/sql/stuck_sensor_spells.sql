WITH stuck AS (
    SELECT patient_id, device_id, vital, slot_start, min(value) AS stuck_value
    FROM usable_values
    GROUP BY ALL
    HAVING min(value) = max(value) AND min(value) <> 0 AND max(event_time) - min(event_time) >= INTERVAL 2 MINUTE
), numbered AS (
    SELECT *, slot_start - to_minutes(5 * row_number() OVER in_order) AS run
    FROM stuck
    WINDOW in_order AS (PARTITION BY patient_id, device_id, vital, stuck_value ORDER BY slot_start)
)
SELECT patient_id, device_id, vital, min(slot_start) AS spell_start, max(slot_start) + INTERVAL 5 MINUTE AS spell_end,
    stuck_value, count(*) AS slot_count
FROM numbered
GROUP BY patient_id, device_id, vital, stuck_value, run
HAVING slot_count >= 2
