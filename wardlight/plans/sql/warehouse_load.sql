SELECT sha256('demo-only:' || patient_id) AS pseudonym,
    date_trunc('month', event_date)::DATE AS event_month,
    (event_date - min(event_date) OVER (PARTITION BY patient_id, event_month))::INT AS elapsed_days,
    * EXCLUDE (patient_id, event_date),
    1::BIGINT AS load_id
FROM patient_daily_records
