WITH patient_days AS (
    SELECT patient_id, age_group, event_time::DATE AS event_date, count(*) AS readings,
        avg(heart_rate) AS avg_hr,
        avg(bp_systolic) AS avg_bp_systolic,
        avg(bp_diastolic) AS avg_bp_diastolic,
        avg(glucose) AS avg_glucose,
        avg(spo2) AS avg_spo2
    FROM usable_readings
    GROUP BY ALL
)
SELECT ['age_date', 'age', 'date', 'all'][grouping(age_group, event_date) + 1] AS group_level, age_group, event_date,
    count(DISTINCT patient_id) AS patient_count,
    count(*) AS patient_days,
    sum(readings)::BIGINT AS reading_count,
    avg(avg_hr) AS avg_hr,
    avg(avg_bp_systolic) AS avg_bp_systolic,
    avg(avg_bp_diastolic) AS avg_bp_diastolic,
    avg(avg_glucose) AS avg_glucose,
    avg(avg_spo2) AS avg_spo2
FROM patient_days
GROUP BY CUBE (age_group, event_date)
HAVING count(*) > 0
