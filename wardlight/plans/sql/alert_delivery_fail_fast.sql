SELECT patient_id, age_group, window_start,
    sha256(json_object('style', 'brief', 'patient_id', patient_id, 'age_group', age_group,
        'window_start', epoch_us(window_start), 'batch_id', 0, 'finding', split_part(alert_type, ' (', 1)
    )::VARCHAR) AS alert_id,
    left(subject, 99) AS delivered_subject,
    length(subject) >= 100 AS was_cut,
    bool_or(length(subject) >= 100) OVER () AS first_run_failed
FROM alerts_brief
