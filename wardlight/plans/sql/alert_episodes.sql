SELECT patient_id, age_group, min(window_start) AS episode_start, max(window_end) AS episode_end, rule_name,
    count(*) AS window_count, if(sign > 0, max(measured_value), min(measured_value)) AS worst_value
FROM (
    SELECT *, window_start - to_minutes(
        row_number() OVER (PARTITION BY patient_id, age_group, rule_name ORDER BY window_start)) AS run
    FROM limit_tests
    WHERE rule_name = reported_rule
)
GROUP BY patient_id, age_group, rule_name, sign, run
