WITH fates AS (
    SELECT make_timestamp(epoch_us(queued_at)) AS queued, count(attempt_id) AS attempts,
        count(*) FILTER (status = 'sent') AS successes,
        (epoch_us(min(attempted_at) FILTER (status = 'sent')) - epoch_us(queued_at)) / 1e6 AS wait
    FROM alert_outbox LEFT JOIN alert_attempts USING (alert_id)
    GROUP BY alert_id, queued_at
)
SELECT date_trunc('hour', queued) AS queued_hour, count(*) AS alert_count, sum(attempts)::BIGINT AS attempt_count,
    count(*) FILTER (successes > 0) AS sent_count, count(*) FILTER (successes > 1) AS repeated_count,
    count(*) FILTER (attempts > 0 AND successes = 0) AS failed_count, count(*) FILTER (attempts = 0) AS unoffered_count,
    median(wait) AS median_wait_seconds, max(wait) AS max_wait_seconds
FROM fates
GROUP BY queued_hour
