WITH readings AS (
    SELECT anomaly_type, (
        SELECT list(w.rule_name) FILTER (w.rule_name IS NOT NULL)
        FROM judged_windows w
        WHERE w.patient_id = r.patient_id AND w.age_group IS NOT DISTINCT FROM r.age_group
            AND w.window_start <= r.event_time AND r.event_time < w.window_end
    ) AS fired
    FROM valid_readings r
)
SELECT anomaly_type, count(*) AS reading_count, count(fired) AS caught_count,
    count(*) FILTER (list_contains(fired, CASE anomaly_type
        WHEN 'Arrhythmia' THEN 'Tachycardia'
        WHEN 'Glucose Spike' THEN 'Hyperglycemia'
        WHEN 'Hypertensive Crisis' THEN 'Hypertensive Crisis'
    END)) AS expected_count,
    caught_count / reading_count AS caught_share
FROM readings
GROUP BY anomaly_type
