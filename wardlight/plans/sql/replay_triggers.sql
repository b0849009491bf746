WITH landed AS (
    SELECT time_bucket(INTERVAL 30 SECOND, landed_at) AS batch_start, count(*) AS row_count
    FROM parsed_readings
    GROUP BY ALL
), valid AS (
    SELECT batch_start, count(*) AS valid_count, count(*) FILTER (is_left_out) AS late_count
    FROM trigger_arrivals
    WHERE back = 4
    GROUP BY ALL
), updated AS (
    SELECT batch_start, count(*) AS updated_windows, count(rule_name) AS rule_alerts
    FROM trigger_versions
    GROUP BY ALL
)
SELECT batch_start, row_count, coalesce(valid_count, 0) AS valid_count, coalesce(late_count, 0) AS late_count,
    coalesce(updated_windows, 0) AS updated_windows, coalesce(rule_alerts, 0) AS rule_alerts
FROM landed
LEFT JOIN valid USING (batch_start)
LEFT JOIN updated USING (batch_start)
