WITH per_rule AS (
    SELECT window_start::DATE AS window_date, patient_id, priority, rule_name,
        count(*) AS window_count, count(*) FILTER (rule_name = reported_rule) AS hits
    FROM limit_tests
    GROUP BY ALL
)
SELECT window_date,
    (row_number() OVER (PARTITION BY window_date ORDER BY sum(hits) DESC, patient_id))::INT AS review_rank,
    patient_id, sum(hits)::BIGINT AS flagged_windows, window_count,
    first(rule_name ORDER BY hits DESC, priority) AS main_rule
FROM per_rule
GROUP BY window_date, patient_id, window_count
HAVING sum(hits) > 0
QUALIFY review_rank <= 20
