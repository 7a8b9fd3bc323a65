WITH meals AS (
    SELECT *, lead(time_begin) OVER (PARTITION BY subject_id ORDER BY time_begin) AS next_meal
    FROM meal_totals
    WHERE isolated
)
SELECT m.* EXCLUDE (n_items, isolated, next_meal),
    arg_min(glucose, ts) AS glu_at_first_meal, arg_max(glucose, ts) AS glu_at_next_meal,
    max(glucose) AS max_glu_post_meal, max(glucose) - arg_min(glucose, ts) AS diff_glucose
FROM meals m
LEFT JOIN glucose_readings r ON r.subject_id = m.subject_id
    AND ts BETWEEN time_begin AND coalesce(next_meal, 'infinity')
GROUP BY ALL
