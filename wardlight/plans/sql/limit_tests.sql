-- Every sliding window beside each limit. sign is 1 for an upper limit and -1 for a lower one.
SELECT w.patient_id, w.age_group, w.window_start, w.window_end, w.rule_name AS reported_rule, t.*
FROM judged_windows w, LATERAL (VALUES
    (1, 'Tachycardia', avg_hr, 1, 120),
    (2, 'Bradycardia', avg_hr, -1, 50),
    (3, 'Hyperglycemia', avg_glucose, 1, 180),
    (4, 'Hypoglycemia', avg_glucose, -1, 70),
    (5, 'Hypertensive Crisis', avg_bp_systolic, 1, 140),
    (6, 'Hypoxia', nullif(avg_spo2, 0), -1, 92),
    (7, 'High Diastolic', avg_bp_diastolic, 1, 90)
) t(priority, rule_name, measured_value, sign, usual_limit)
