SELECT sha256('demo-only:' || patient_id) AS pseudonym,
    if(age_group IN ('adult', 'elderly', 'pediatric'), age_group, NULL) AS age_group,
    date_trunc('month', event_time)::DATE AS event_month,
    (epoch_us(event_time) - min(epoch_us(event_time)) OVER (PARTITION BY patient_id, event_month)) // 1000000
        AS elapsed_seconds,
    heart_rate, bp_systolic, bp_diastolic, glucose, spo2
FROM usable_readings
