SELECT *, coalesce(max_glucose >= 180, false) AS high_glucose
FROM glucose_after_meals
LEFT JOIN sensor_means_after_meals USING (subject_id, time_begin)
