SELECT patient_id, age_group, window_start,
    rule_anomaly AS alert_type,
    'ALERT: ' || rule_anomaly || ' — ' || patient_id AS subject,
    hr || ' bpm' AS hr_text,
    bp_systolic || '/' || bp_diastolic || ' mmHg' AS bp_text,
    glucose || ' mg/dL' AS glucose_text,
    spo2 || '%' AS spo2_text,
    format('{}: see {} now. Pulse {}, pressure {}, glucose {}, oxygen {}',
        rule_anomaly, patient_id, hr_text, bp_text, glucose_text, spo2_text) AS message
FROM brief_findings
