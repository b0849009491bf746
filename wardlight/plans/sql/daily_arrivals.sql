-- Each reading in each of its windows, with its batch and watermark when there is one batch per landing date.
WITH batches AS (
    SELECT landed_at::DATE AS batch_start,
        max(max(event_time)) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 MINUTE AS watermark
    FROM valid_readings
    GROUP BY batch_start
)
SELECT *, coalesce(window_end <= watermark, false) AS is_left_out
FROM windowed_readings
JOIN batches ON batch_start = landed_at::DATE
