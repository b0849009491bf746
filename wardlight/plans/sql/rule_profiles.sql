SELECT r.profile, w.patient_id, w.age_group, w.window_start, r.rule_id, r.rule_name, w.measured_value
FROM (
    SELECT * FROM window_sliding_summary
    UNPIVOT (measured_value FOR measure_name IN (COLUMNS('^(avg|max)_')))
) w
JOIN alert_rules r ON r.measure_name = w.measure_name AND (r.age_group IS NULL OR r.age_group = w.age_group)
WHERE NOT isnan(r.limit_value) AND CASE r.comparison
    WHEN '>' THEN w.measured_value > r.limit_value
    WHEN '<' THEN w.measured_value < r.limit_value
END
QUALIFY row_number() OVER (
    PARTITION BY r.profile, w.patient_id, w.age_group, w.window_start ORDER BY r.priority, r.rule_id) = 1
