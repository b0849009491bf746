SELECT patient_id,
    CASE
        WHEN patient_id NOT IN (SELECT patient_id FROM patient_roster) THEN 'unlisted'
        WHEN count(landed_at) = 0 THEN 'silent'
        WHEN max(landed_at) + INTERVAL 24 HOUR < (SELECT max(landed_at) FROM parsed_readings) THEN 'lapsed'
        ELSE 'reporting'
    END AS status,
    count(landed_at) AS reading_count,
    max(landed_at) AS last_landed_at
FROM (SELECT patient_id FROM patient_roster UNION SELECT patient_id FROM valid_readings)
LEFT JOIN valid_readings USING (patient_id)
GROUP BY patient_id
