WITH marked AS (
    SELECT subject_id, ts, glucose, glucose >= p95 AS high,
        row_number() OVER (PARTITION BY subject_id ORDER BY ts)
            - row_number() OVER (PARTITION BY subject_id, glucose >= p95 ORDER BY ts) AS run
    FROM glucose_readings JOIN glucose_percentiles USING (subject_id)
), runs AS (
    SELECT subject_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings,
        max(glucose) AS peak_glucose
    FROM marked
    WHERE high
    GROUP BY subject_id, run
)
SELECT r.*, max(time_begin) AS last_meal,
    count(*) FILTER (time_begin >= start_ts - INTERVAL 2 HOUR) > 0 AS after_meal
FROM runs r
LEFT JOIN meal_totals m ON m.subject_id = r.subject_id AND time_begin <= start_ts
GROUP BY ALL
