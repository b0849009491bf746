WITH windows AS (
    SELECT age_group, [avg(heart_rate), avg(glucose), avg(bp_systolic), avg(bp_diastolic), avg(spo2)] AS means
    FROM clean_readings
    GROUP BY patient_id, age_group, time_bucket(INTERVAL 5 MINUTE, event_time)
), features(place, name) AS (
    VALUES (1, 'avg_hr'), (2, 'avg_glucose'), (3, 'avg_bp_systolic'), (4, 'avg_bp_diastolic'), (5, 'avg_spo2')
), pairs AS (
    SELECT age_group, f.name AS feature_a, g.name AS feature_b,
        isfinite(means[f.place]) AND isfinite(means[g.place]) AS has_both,
        if(has_both, means[f.place], NULL) AS a, if(has_both, means[g.place], NULL) AS b
    FROM windows, features f JOIN features g ON f.place < g.place
)
SELECT age_group, feature_a, feature_b, count(a) AS window_count,
    CASE WHEN count(a) >= 3 AND max(a) - min(a) > 1e-10 AND max(b) - min(b) > 1e-10 THEN corr(a, b) END AS correlation
FROM pairs
GROUP BY ALL
