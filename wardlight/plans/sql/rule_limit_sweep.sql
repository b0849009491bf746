SELECT tried.rule_name, limit_value::INT AS limit_value,
    count(patient_id) AS window_count,
    count(DISTINCT patient_id) AS patient_count
FROM (
    SELECT rule_name, usual + unnest(range(-10, 11)) AS limit_value
    FROM (VALUES ('Tachycardia', 120), ('Bradycardia', 50), ('Hyperglycemia', 180), ('Hypoglycemia', 70),
        ('Hypertensive Crisis', 140), ('Hypoxia', 92)) t(rule_name, usual)
) tried
LEFT JOIN limit_tests w ON w.rule_name = tried.rule_name AND sign * measured_value > sign * limit_value
GROUP BY ALL
