SELECT patient_id, age_group, window_start,
    coalesce((avg_hr - avg(avg_hr) OVER ()) / nullif(stddev_pop(avg_hr) OVER (), 0), 0)
        AS z_hr,
    coalesce((avg_glucose - avg(avg_glucose) OVER ()) / nullif(stddev_pop(avg_glucose) OVER (), 0), 0)
        AS z_glucose,
    coalesce((avg_bp_systolic - avg(avg_bp_systolic) OVER ()) / nullif(stddev_pop(avg_bp_systolic) OVER (), 0), 0)
        AS z_bp_systolic,
    coalesce((avg_bp_diastolic - avg(avg_bp_diastolic) OVER ()) / nullif(stddev_pop(avg_bp_diastolic) OVER (), 0), 0)
        AS z_bp_diastolic,
    coalesce((avg_spo2 - avg(avg_spo2) OVER ()) / nullif(stddev_pop(avg_spo2) OVER (), 0), 0)
        AS z_spo2
FROM window_sliding_summary
WHERE isfinite(COLUMNS('^avg_'))
