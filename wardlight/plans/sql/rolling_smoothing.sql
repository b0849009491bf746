SELECT patient_id, event_time, count(*) OVER span AS reading_count,
    avg(heart_rate) OVER span AS avg_hr,
    avg(bp_systolic) OVER span AS avg_bp_systolic,
    avg(bp_diastolic) OVER span AS avg_bp_diastolic,
    avg(glucose) OVER span AS avg_glucose,
    avg(spo2) OVER span AS avg_spo2
FROM usable_readings
WINDOW span AS (
    PARTITION BY patient_id ORDER BY epoch_us(event_time) RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER (PARTITION BY patient_id, event_time) = 1
