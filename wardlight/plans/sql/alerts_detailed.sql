SELECT patient_id, age_group, window_start,
    sha256(json_object('style', 'detailed', 'patient_id', patient_id, 'age_group', age_group,
        'window_start', epoch_us(window_start), 'batch_id', 0, 'finding', rule_name)::VARCHAR) AS alert_id,
    rule_anomaly AS alert_type,
    'ALERT: ' || rule_anomaly || ' — Patient ' || patient_id AS subject,
    reading_count,
    hr || ' bpm' AS hr_text,
    bp_systolic || '/' || bp_diastolic || ' mmHg' AS bp_text,
    glucose || ' mg/dL' AS glucose_text,
    spo2 || '%' AS spo2_text,
    concat_ws(chr(10),
        'Patient ' || patient_id || ' needs attention now: ' || rule_anomaly || '.',
        'In the window from ' || window_start || ' to ' || window_end || ' UTC, '
            || reading_count || ' reading(s) averaged',
        '- heart rate ' || hr_text,
        '- blood pressure ' || bp_text,
        '- glucose ' || glucose_text,
        '- oxygen saturation ' || spo2_text) AS message
FROM detailed_findings
