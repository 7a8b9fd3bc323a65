WITH means AS (
    SELECT m.subject_id, time_begin, metric,
        CASE WHEN count(value) = count(*) THEN avg(value) END AS mean
    FROM meal_totals m
    JOIN sensor_samples s ON s.subject_id = m.subject_id
        AND ts BETWEEN time_begin AND time_begin + INTERVAL 2 HOUR
    GROUP BY ALL
)
SELECT subject_id, time_begin,
    max(mean) FILTER (metric = 'temp') AS mean_temp,
    max(mean) FILTER (metric = 'hr') AS mean_hr,
    max(mean) FILTER (metric = 'acc') AS mean_acc,
    max(mean) FILTER (metric = 'eda') AS mean_eda
FROM means
GROUP BY ALL
