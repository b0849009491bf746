-- Each valid reading once for each of its five sliding windows.
SELECT *,
    date_trunc('minute', event_time) - to_minutes(back) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end
FROM (SELECT *, unnest(range(5)) AS back FROM valid_readings)
