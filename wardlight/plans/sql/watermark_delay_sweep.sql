WITH tried AS (
    SELECT delay_minutes, back,
        coalesce(window_end <= watermark + INTERVAL 10 MINUTE - to_minutes(delay_minutes), false) AS is_lost
    FROM (SELECT unnest([0, 1, 2, 5, 10, 20, 30, 60, 240]) AS delay_minutes)
    LEFT JOIN trigger_arrivals ON true
)
-- A reading keeps all its windows if it keeps the earliest, and loses all if it loses the latest.
SELECT delay_minutes,
    count(*) FILTER (back = 4 AND NOT is_lost) AS kept_count,
    count(*) FILTER (back = 4 AND is_lost) - count(*) FILTER (back = 0 AND is_lost) AS partly_lost_count,
    count(*) FILTER (back = 0 AND is_lost) AS lost_count,
    count(*) FILTER (is_lost) AS windows_lost
FROM tried
GROUP BY delay_minutes
