SELECT patient_id, event_time::DATE AS event_date,
    count(DISTINCT date_trunc('minute', event_time)) AS monitored_minutes,
    avg(heart_rate) AS avg_hr,
    avg(bp_systolic) AS avg_bp_systolic,
    avg(bp_diastolic) AS avg_bp_diastolic,
    avg(glucose) AS avg_glucose,
    avg(spo2) AS avg_spo2,
    count(*) AS reading_count,
    max(heart_rate) AS max_hr,
    max(glucose) AS max_glucose,
    max(bp_systolic) AS max_bp_systolic,
    min(spo2) AS min_spo2
FROM usable_readings
GROUP BY ALL
