-- Windows that break a rule, with their means as text and their label in the detailed style.
SELECT *,
    rule_name || ' (' || CASE
        WHEN rule_name IN ('Tachycardia', 'Bradycardia') THEN 'HR=' || hr || ' bpm'
        WHEN rule_name IN ('Hyperglycemia', 'Hypoglycemia') THEN 'Glucose=' || glucose || ' mg/dL'
        WHEN rule_name = 'Hypertensive Crisis' THEN 'BP=' || bp_systolic || '/' || bp_diastolic || ' mmHg'
        ELSE 'SpO2=' || spo2 || '%'
    END || ')' AS rule_anomaly
FROM (
    SELECT *, if(COLUMNS('avg_(.*)') = 0, '0', coalesce(printf('%.1f', COLUMNS('avg_(.*)')), 'nan')) AS '\1'
    FROM judged_windows
    WHERE rule_name IS NOT NULL
)
