-- A reading that is left out of any window is left out of its earliest, four minutes back.
SELECT patient_id, device_id, event_time, landed_at,
    date_trunc('minute', watermark) AS closed_through,
    least(5, date_diff('minute', window_end, closed_through) + 1)::INT AS windows_lost
FROM daily_arrivals
WHERE is_left_out AND back = 4
