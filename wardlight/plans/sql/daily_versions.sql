-- One version of a window per landing date in which it took a reading, with its values so far.
SELECT patient_id, age_group, window_start, window_end,
    if(bool_or(isnan(heart_rate)) OVER so_far, NULL, avg(heart_rate) OVER so_far) AS avg_hr,
    if(bool_or(isnan(bp_systolic)) OVER so_far, NULL, avg(bp_systolic) OVER so_far) AS avg_bp_systolic,
    if(bool_or(isnan(bp_diastolic)) OVER so_far, NULL, avg(bp_diastolic) OVER so_far) AS avg_bp_diastolic,
    if(bool_or(isnan(glucose)) OVER so_far, NULL, avg(glucose) OVER so_far) AS avg_glucose,
    if(bool_or(isnan(spo2)) OVER so_far, NULL, avg(spo2) OVER so_far) AS avg_spo2,
    count(*) OVER so_far AS reading_count,
    if(bool_or(isnan(heart_rate)) OVER so_far, NULL, max(heart_rate) OVER so_far) AS max_hr,
    if(bool_or(isnan(glucose)) OVER so_far, NULL, max(glucose) OVER so_far) AS max_glucose,
    if(bool_or(isnan(bp_systolic)) OVER so_far, NULL, max(bp_systolic) OVER so_far) AS max_bp_systolic,
    batch_start,
    batch_start = max(batch_start) OVER (PARTITION BY patient_id, age_group, window_start) AS is_last,
    CASE
        WHEN avg_hr > 120 THEN 'Tachycardia'
        WHEN avg_hr < 50 THEN 'Bradycardia'
        WHEN avg_glucose > 180 THEN 'Hyperglycemia'
        WHEN avg_glucose < 70 THEN 'Hypoglycemia'
        WHEN avg_bp_systolic > 140 THEN 'Hypertensive Crisis'
        WHEN avg_spo2 < 92 AND avg_spo2 <> 0 THEN 'Hypoxia'
    END AS rule_name
FROM daily_arrivals
WHERE NOT is_left_out
WINDOW so_far AS (PARTITION BY patient_id, age_group, window_start ORDER BY batch_start)
QUALIFY row_number() OVER (PARTITION BY patient_id, age_group, window_start, batch_start) = 1
