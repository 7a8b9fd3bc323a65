WITH points AS (
    SELECT *, (epoch_us(ts) - epoch_us(time_begin)) / 6e7 AS elapsed,
        first_value(ts) OVER (PARTITION BY subject_id, time_begin ORDER BY glucose DESC, ts) AS peak
    FROM meal_curves
    WHERE ts IS NOT NULL
)
SELECT subject_id, time_begin, arg_min(glucose, ts) AS start_glucose, max(glucose) AS peak_glucose,
    max(elapsed) FILTER (ts = peak) AS minutes_to_peak,
    max(elapsed) FILTER (ts < peak AND glucose_change <= 0) AS minutes_to_rise,
    CASE WHEN max(glucose_change) > 0
        THEN min(elapsed) FILTER (ts > peak AND glucose_change <= 0) END AS minutes_to_return
FROM points
GROUP BY subject_id, time_begin
