SELECT * FROM parsed_readings WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
