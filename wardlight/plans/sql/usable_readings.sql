-- Cleaned readings without NaN, with the five-minute slot that each falls in.
SELECT * REPLACE (
        if(isnan(bp_diastolic), NULL, bp_diastolic) AS bp_diastolic,
        if(isnan(spo2), NULL, spo2) AS spo2),
    time_bucket(INTERVAL 5 MINUTE, event_time) AS slot_start
FROM clean_readings
