SELECT patient_id, age_group, window_start, count(*) AS version_count, count(rule_name) AS alert_count,
    min(batch_start) FILTER (rule_name IS NOT NULL) + INTERVAL 30 SECOND AS first_alert_at,
    first(rule_name ORDER BY batch_start) FILTER (rule_name IS NOT NULL) AS first_rule,
    max(rule_name) FILTER (is_last) AS final_rule,
    final_rule IS NULL AS is_withdrawn
FROM trigger_versions
GROUP BY patient_id, age_group, window_start
HAVING alert_count > 0
