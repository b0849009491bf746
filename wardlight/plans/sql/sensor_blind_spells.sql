WITH faults AS (
    SELECT patient_id, age_group, vital, window_start, window_end, if(mean IS NULL, 'missing', 'zero') AS fault,
        window_start - to_minutes(
            row_number() OVER (PARTITION BY patient_id, age_group, vital, fault ORDER BY window_start)) AS run
    FROM window_sliding_summary, LATERAL (VALUES
        ('heart_rate', avg_hr), ('bp_systolic', avg_bp_systolic), ('bp_diastolic', avg_bp_diastolic),
        ('glucose', avg_glucose), ('spo2', avg_spo2)
    ) t(vital, mean)
    WHERE mean IS NULL OR mean = 0
)
SELECT patient_id, age_group, vital, min(window_start) AS spell_start, max(window_end) AS spell_end, fault,
    count(*) AS window_count
FROM faults
GROUP BY patient_id, age_group, vital, fault, run
