-- Every sliding window with the name of the first rule that it breaks, or null.
SELECT *,
    CASE
        WHEN avg_hr > 120 THEN 'Tachycardia'
        WHEN avg_hr < 50 THEN 'Bradycardia'
        WHEN avg_glucose > 180 THEN 'Hyperglycemia'
        WHEN avg_glucose < 70 THEN 'Hypoglycemia'
        WHEN avg_bp_systolic > 140 THEN 'Hypertensive Crisis'
        WHEN avg_spo2 < 92 AND avg_spo2 <> 0 THEN 'Hypoxia'
    END AS rule_name
FROM window_sliding_summary
