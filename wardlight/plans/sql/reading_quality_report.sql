SELECT landed_at::DATE AS landed_date, device_id,
    count(*) AS row_count,
    count(*) FILTER (patient_id IS NULL) AS no_patient_count,
    count(*) FILTER (event_time IS NULL) AS bad_time_count,
    count(*) FILTER (coalesce(
        isnan(heart_rate) OR isnan(bp_systolic) OR isnan(bp_diastolic) OR isnan(glucose) OR isnan(spo2), true)
    ) AS missing_vital_count,
    count(*) FILTER ((NOT isnan(heart_rate) AND heart_rate NOT BETWEEN 0 AND 300)
        OR (NOT isnan(bp_systolic) AND bp_systolic NOT BETWEEN 0 AND 300)
        OR (NOT isnan(glucose) AND glucose NOT BETWEEN 0 AND 1000)) AS implausible_count,
    count(*) - count(DISTINCT row(
        patient_id, age_group, heart_rate, bp_systolic, bp_diastolic, glucose, spo2, timestamp, anomaly_type)
    ) AS repeat_count
FROM parsed_readings
GROUP BY ALL
