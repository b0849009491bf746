WITH RECURSIVE remaining AS (
    SELECT age_group, vital, count(*) AS value_count, list(value) AS kept, 0 AS passes
    FROM usable_values
    GROUP BY ALL
    UNION ALL
    SELECT age_group, vital, value_count, narrowed, passes + 1
    FROM (
        SELECT *, list_filter(kept, lambda value: abs(value - mean) <= 3 * deviation) AS narrowed
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM remaining)
        WHERE deviation > 0
    )
    WHERE passes < 20 AND len(narrowed) < len(kept)
)
SELECT age_group, vital, value_count, len(kept) AS kept_count, passes AS rounds, list_avg(kept) AS kept_mean,
    kept_mean - 3 * list_stddev_pop(kept) AS range_low, kept_mean + 3 * list_stddev_pop(kept) AS range_high
FROM remaining
QUALIFY passes = max(passes) OVER (PARTITION BY age_group, vital)
