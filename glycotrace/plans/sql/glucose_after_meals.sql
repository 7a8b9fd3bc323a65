SELECT m.* EXCLUDE (n_items, isolated),
    max(glucose) AS max_glucose, arg_min(glucose, ts) AS start_glucose,
    max(glucose) - arg_min(glucose, ts) AS diff_glucose
FROM meal_totals m
LEFT JOIN glucose_readings r ON r.subject_id = m.subject_id
    AND ts BETWEEN time_begin AND time_begin + INTERVAL 2 HOUR
WHERE isolated
GROUP BY ALL
