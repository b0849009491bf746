SELECT patient_id, age_group,
    if(NOT isnan(heart_rate) AND heart_rate BETWEEN 0 AND 300, heart_rate, NULL) AS heart_rate,
    if(NOT isnan(bp_systolic) AND bp_systolic BETWEEN 0 AND 300, bp_systolic, NULL) AS bp_systolic,
    bp_diastolic,
    if(NOT isnan(glucose) AND glucose BETWEEN 0 AND 1000, glucose, NULL) AS glucose,
    spo2, timestamp, device_id, anomaly_type, event_time, landed_at
FROM valid_readings
