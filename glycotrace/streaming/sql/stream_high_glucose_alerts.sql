SELECT subject_id, ts, glucose,
    lag(ts) OVER series AS previous_ts, lag(glucose) OVER series AS previous_glucose
FROM glucose_readings
WINDOW series AS (PARTITION BY subject_id ORDER BY ts)
QUALIFY glucose >= 180 AND coalesce(previous_glucose, 0) < 180
