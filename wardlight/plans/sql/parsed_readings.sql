-- Every landed row, with times in UTC and a null event_time where the text names no instant.
SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at),
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN make_timestamp(epoch_us(try_cast(
            timestamp || if(regexp_matches(timestamp, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)))
    END AS event_time
FROM vital_readings
