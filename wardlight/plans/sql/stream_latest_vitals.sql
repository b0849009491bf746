SELECT patient_id,
    last(heart_rate ORDER BY event_time, heart_rate) FILTER (heart_rate IS NOT NULL) AS heart_rate,
    last(bp_systolic ORDER BY event_time, bp_systolic) FILTER (bp_systolic IS NOT NULL) AS bp_systolic,
    last(bp_diastolic ORDER BY event_time, bp_diastolic) FILTER (bp_diastolic IS NOT NULL) AS bp_diastolic,
    last(glucose ORDER BY event_time, glucose) FILTER (glucose IS NOT NULL) AS glucose,
    last(spo2 ORDER BY event_time, spo2) FILTER (spo2 IS NOT NULL) AS spo2,
    max(event_time) AS last_event_time,
    count(*) AS reading_count
FROM usable_readings
GROUP BY patient_id
