SELECT subject_id, ts, glucose, glucose - lag(glucose) OVER series AS diff_1,
    glucose - lag(glucose, 2) OVER series AS diff_2, diff_2 / 2 AS rate_2
FROM glucose_readings
WINDOW series AS (PARTITION BY subject_id ORDER BY ts)
