SELECT patient_id, age_group, window_start, window_end,
    if(bool_or(isnan(heart_rate)), NULL, avg(heart_rate)) AS avg_hr,
    if(bool_or(isnan(bp_systolic)), NULL, avg(bp_systolic)) AS avg_bp_systolic,
    if(bool_or(isnan(bp_diastolic)), NULL, avg(bp_diastolic)) AS avg_bp_diastolic,
    if(bool_or(isnan(glucose)), NULL, avg(glucose)) AS avg_glucose,
    if(bool_or(isnan(spo2)), NULL, avg(spo2)) AS avg_spo2,
    count(*) AS reading_count,
    if(bool_or(isnan(heart_rate)), NULL, max(heart_rate)) AS max_hr,
    if(bool_or(isnan(glucose)), NULL, max(glucose)) AS max_glucose,
    if(bool_or(isnan(bp_systolic)), NULL, max(bp_systolic)) AS max_bp_systolic
FROM windowed_readings
GROUP BY ALL
