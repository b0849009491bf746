SELECT patient_id, age_group, window_start, priority, rule_name, measured_value,
    rule_name IS NOT DISTINCT FROM reported_rule AS is_reported
FROM limit_tests
WHERE sign * measured_value > sign * usual_limit
