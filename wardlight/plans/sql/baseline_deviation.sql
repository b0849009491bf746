WITH slots AS (
    SELECT patient_id, vital, slot_start, avg(value) AS slot_mean
    FROM usable_values
    WHERE vital IN ('heart_rate', 'bp_systolic', 'glucose')
    GROUP BY ALL
)
SELECT *, count(*) OVER baseline AS baseline_slots, avg(slot_mean) OVER baseline AS baseline_mean,
    (slot_mean - baseline_mean) / greatest(1, stddev_pop(slot_mean) OVER baseline) AS z_score
FROM slots
WINDOW baseline AS (PARTITION BY patient_id, vital ORDER BY slot_start
    RANGE BETWEEN INTERVAL 48 HOUR PRECEDING AND INTERVAL 5 MINUTE PRECEDING)
QUALIFY baseline_slots >= 6 AND abs(z_score) > 3
