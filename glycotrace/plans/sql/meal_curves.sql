SELECT m.subject_id, time_begin, (row_number() OVER curve - 1)::INT AS point_no, ts,
    5 * round_even((epoch_us(ts) - epoch_us(first_value(ts) OVER curve)) / 3e8, 0)::INT
        AS offset_minutes,
    glucose, glucose - first_value(glucose) OVER curve AS glucose_change
FROM meal_totals m
LEFT JOIN glucose_readings r ON r.subject_id = m.subject_id
    AND ts BETWEEN time_begin AND time_begin + INTERVAL 3 HOUR
WINDOW curve AS (PARTITION BY m.subject_id, time_begin ORDER BY ts)
