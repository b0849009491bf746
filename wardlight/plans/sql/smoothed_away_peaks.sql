SELECT patient_id, age_group, window_start, vital, peak_value, mean_value, reading_count
FROM judged_windows, LATERAL (VALUES
    ('heart_rate', max_hr, avg_hr, 120),
    ('glucose', max_glucose, avg_glucose, 180),
    ('bp_systolic', max_bp_systolic, avg_bp_systolic, 140)
) t(vital, peak_value, mean_value, upper_limit)
WHERE rule_name IS NULL AND peak_value > upper_limit
