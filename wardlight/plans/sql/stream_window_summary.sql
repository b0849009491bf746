SELECT * FROM window_sliding_summary
