SELECT device_id, count(*) AS reading_count, min(delay) AS min_delay_seconds, median(delay) AS median_delay_seconds,
    count(*) FILTER (delay < 0) AS ahead_count,
    count(*) FILTER (delay < -600) AS far_ahead_count,
    count(*) FILTER (delay > 30 * 86400) AS reset_count
FROM (SELECT device_id, (epoch_us(landed_at) - epoch_us(event_time)) / 1e6 AS delay FROM valid_readings)
WHERE device_id IS NOT NULL
GROUP BY device_id
