SELECT w.patient_id, w.age_group, w.window_start,
    w.avg_hr, w.avg_bp_systolic, w.avg_bp_diastolic, w.avg_glucose, w.avg_spo2, w.reading_count,
    coalesce(stored.reading_count, 0) AS stored_count, stored.rule_name AS rule_before, w.rule_name AS rule_after
FROM judged_windows w
LEFT JOIN daily_versions stored ON stored.is_last AND stored.patient_id = w.patient_id
    AND stored.age_group IS NOT DISTINCT FROM w.age_group AND stored.window_start = w.window_start
WHERE w.reading_count > stored_count
