WITH split AS (
    SELECT patient_id, window_start, count(*) AS group_count, count(rule_name) AS flagged_groups
    FROM judged_windows
    GROUP BY ALL
    HAVING count(*) > 1
), joined AS (
    SELECT patient_id, window_start, count(*) AS reading_count,
        if(bool_or(isnan(heart_rate)), NULL, avg(heart_rate)) AS avg_hr,
        if(bool_or(isnan(glucose)), NULL, avg(glucose)) AS avg_glucose,
        if(bool_or(isnan(bp_systolic)), NULL, avg(bp_systolic)) AS avg_bp_systolic,
        if(bool_or(isnan(spo2)), NULL, avg(spo2)) AS avg_spo2
    FROM windowed_readings
    GROUP BY ALL
)
SELECT patient_id, window_start, group_count, flagged_groups, reading_count,
    CASE
        WHEN avg_hr > 120 THEN 'Tachycardia'
        WHEN avg_hr < 50 THEN 'Bradycardia'
        WHEN avg_glucose > 180 THEN 'Hyperglycemia'
        WHEN avg_glucose < 70 THEN 'Hypoglycemia'
        WHEN avg_bp_systolic > 140 THEN 'Hypertensive Crisis'
        WHEN avg_spo2 < 92 AND avg_spo2 <> 0 THEN 'Hypoxia'
    END AS joined_rule
FROM split JOIN joined USING (patient_id, window_start)
