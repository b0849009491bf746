WITH dated AS (
    SELECT *, window_start::DATE AS window_date,
        count(DISTINCT patient_id) OVER (PARTITION BY window_start::DATE, age_group) AS monitored_patients
    FROM judged_windows
)
SELECT window_date, age_group, rule_name,
    count(*) AS flagged_windows, count(DISTINCT patient_id) AS flagged_patients, monitored_patients,
    flagged_patients / monitored_patients AS prevalence
FROM dated
WHERE rule_name IS NOT NULL
GROUP BY window_date, age_group, rule_name, monitored_patients
