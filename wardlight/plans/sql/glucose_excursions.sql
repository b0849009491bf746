WITH slots AS (SELECT patient_id, slot_start, avg(glucose) AS mean FROM usable_readings GROUP BY ALL)
SELECT later.patient_id, later.slot_start, later.mean AS avg_glucose, earlier.mean AS previous_glucose,
    later.mean - earlier.mean AS glucose_change, if(glucose_change > 0, 'rise', 'fall') AS direction
FROM slots later
JOIN slots earlier ON earlier.patient_id = later.patient_id
    AND earlier.slot_start = later.slot_start - INTERVAL 5 MINUTE
WHERE abs(glucose_change) > 30
