-- Windows that break a rule once missing means have their defaults, with their label in the brief style.
SELECT *,
    CASE
        WHEN coalesce(avg_hr, 0) > 120 THEN 'Tachycardia (HR=' || hr || ')'
        WHEN coalesce(avg_hr, 0) < 50 THEN 'Bradycardia (HR=' || hr || ')'
        WHEN coalesce(avg_glucose, 0) > 180 THEN 'Hyperglycemia (Glucose=' || glucose || ')'
        WHEN coalesce(avg_glucose, 0) < 70 THEN 'Hypoglycemia (Glucose=' || glucose || ')'
        WHEN coalesce(avg_bp_systolic, 0) > 140 THEN 'Hypertensive Crisis (BP=' || bp_systolic || ')'
        WHEN coalesce(nullif(avg_spo2, 0), 100) < 92 THEN 'Hypoxia (SpO2=' || spo2 || '%)'
    END AS rule_anomaly
FROM (
    SELECT *, coalesce(printf('%.1f', nullif(COLUMNS('avg_(.*)'), 0)), '0') AS '\1'
    FROM window_sliding_summary
)
WHERE rule_anomaly IS NOT NULL
