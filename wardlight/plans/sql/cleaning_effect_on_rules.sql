WITH cleaned AS (
    SELECT patient_id, age_group, window_start,
        avg(heart_rate) FILTER (NOT isnan(heart_rate) AND heart_rate BETWEEN 0 AND 300) AS avg_hr,
        avg(glucose) FILTER (NOT isnan(glucose) AND glucose BETWEEN 0 AND 1000) AS avg_glucose,
        avg(bp_systolic) FILTER (NOT isnan(bp_systolic) AND bp_systolic BETWEEN 0 AND 300) AS avg_bp_systolic,
        if(bool_or(isnan(spo2)), NULL, avg(spo2)) AS avg_spo2,
        CASE
            WHEN avg_hr > 120 THEN 'Tachycardia'
            WHEN avg_hr < 50 THEN 'Bradycardia'
            WHEN avg_glucose > 180 THEN 'Hyperglycemia'
            WHEN avg_glucose < 70 THEN 'Hypoglycemia'
            WHEN avg_bp_systolic > 140 THEN 'Hypertensive Crisis'
            WHEN avg_spo2 < 92 AND avg_spo2 <> 0 THEN 'Hypoxia'
        END AS rule_name
    FROM windowed_readings
    GROUP BY patient_id, age_group, window_start
)
SELECT coalesce(w.rule_name, 'none') AS raw_rule, coalesce(c.rule_name, 'none') AS cleaned_rule,
    count(*) AS window_count, count(DISTINCT w.patient_id) AS patient_count
FROM judged_windows w
JOIN cleaned c ON c.patient_id = w.patient_id AND c.window_start = w.window_start
    AND c.age_group IS NOT DISTINCT FROM w.age_group
GROUP BY ALL
