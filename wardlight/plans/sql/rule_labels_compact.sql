SELECT patient_id, age_group, window_start, rule_anomaly,
    (rule_anomaly LIKE 'Bradycardia%' AND avg_hr IS NULL)
        OR (rule_anomaly LIKE 'Hypoglycemia%' AND avg_glucose IS NULL) AS from_default
FROM brief_findings
