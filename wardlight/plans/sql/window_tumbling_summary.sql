SELECT * FROM window_sliding_summary WHERE minute(window_start) % 5 = 0
