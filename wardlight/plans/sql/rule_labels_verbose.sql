SELECT patient_id, age_group, window_start, reading_count, rule_name, rule_anomaly FROM detailed_findings
