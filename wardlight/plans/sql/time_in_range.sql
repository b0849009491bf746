WITH instants AS (
    SELECT patient_id, vital, event_time, low, high, avg(value) AS level,
        least(300, (lead(epoch_us(event_time)) OVER (PARTITION BY patient_id, vital ORDER BY event_time)
            - epoch_us(event_time)) / 1e6) AS held
    FROM usable_values
    JOIN (VALUES ('heart_rate', 50, 120), ('glucose', 70, 180)) ranges(vital, low, high) USING (vital)
    GROUP BY patient_id, vital, event_time, low, high
)
SELECT patient_id, event_time::DATE AS event_date, vital,
    sum(if(level < low, held, 0)) AS seconds_below,
    sum(if(level BETWEEN low AND high, held, 0)) AS seconds_within,
    sum(if(level > high, held, 0)) AS seconds_above,
    seconds_within / sum(held) AS share_within
FROM instants
GROUP BY patient_id, event_date, vital
