SELECT subject_id, time_begin, total_carb, max_glucose, start_glucose, diff_glucose,
    coalesce(max_glucose >= 180, false) AS high_glucose
FROM glucose_after_meals
