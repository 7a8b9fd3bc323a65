SELECT m.*, mean_temp, mean_hr, mean_acc, mean_eda,
    coalesce(max_glu_post_meal >= 180, false) AS high_glucose
FROM glucose_between_meals m
LEFT JOIN sensor_means_after_meals s ON s.subject_id = m.subject_id
    AND s.time_begin = m.time_begin AND max_glu_post_meal IS NOT NULL
