WITH checked AS (
    SELECT patient_id, event_time, age_group AS reported_age_group, (
        SELECT listing.age_group
        FROM patient_roster listing
        WHERE listing.patient_id = r.patient_id AND listing.age_group IS NOT NULL
            AND epoch_us(listing.listed_at) <= epoch_us(r.event_time)
        ORDER BY listing.listed_at DESC, listing.age_group
        LIMIT 1
    ) AS listed_age_group
    FROM valid_readings r
)
SELECT patient_id, reported_age_group, listed_age_group,
    count(*) AS reading_count, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM checked
WHERE listed_age_group IS NOT NULL AND reported_age_group IS DISTINCT FROM listed_age_group
GROUP BY ALL
