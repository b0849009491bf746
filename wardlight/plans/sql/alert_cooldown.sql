WITH RECURSIVE sent AS (
    SELECT patient_id, rule_name, min(window_start) AS sent_at
    FROM judged_windows
    WHERE rule_name IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT patient_id, rule_name, min(window_start)
    FROM sent JOIN judged_windows USING (patient_id, rule_name)
    WHERE window_start >= sent_at + INTERVAL 15 MINUTE
    GROUP BY ALL
)
SELECT patient_id, rule_name, sent_at AS window_start, count(*) AS covered_windows
FROM sent JOIN judged_windows w USING (patient_id, rule_name)
WHERE w.window_start >= sent_at AND w.window_start < sent_at + INTERVAL 15 MINUTE
GROUP BY patient_id, rule_name, sent_at
