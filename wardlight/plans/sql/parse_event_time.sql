SELECT patient_id, device_id, timestamp, event_time, landed_at FROM valid_readings
