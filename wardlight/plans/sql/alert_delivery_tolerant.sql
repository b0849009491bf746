SELECT patient_id, age_group, window_start, alert_id, subject,
    if(length(subject) < 100, 'sent', 'failed') AS status,
    CASE WHEN status = 'failed'
        THEN format('ValueError: the subject has {} characters, but only 99 are allowed', length(subject))
    END AS error_text
FROM alerts_detailed
