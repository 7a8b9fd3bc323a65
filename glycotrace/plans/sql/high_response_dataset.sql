SELECT subject_id, time_begin, total_carb, sugar, protein, total_fat, gi, start_glucose, max_glucose,
    p95 AS threshold, max_glucose >= p95 AS high_glucose, coalesce(held_out, false) AS held_out
FROM glucose_after_meals
JOIN glucose_percentiles USING (subject_id)
JOIN participants USING (subject_id)
WHERE max_glucose IS NOT NULL AND gi IS NOT NULL
  AND round(total_carb, 6) <= 400 AND round(total_fat, 6) <= 200
