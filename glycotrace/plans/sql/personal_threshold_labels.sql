SELECT subject_id, time_begin, max_glucose, p80, p90, p95,
    coalesce(max_glucose >= p80, false) AS high_80,
    coalesce(max_glucose >= p90, false) AS high_90,
    coalesce(max_glucose >= p95, false) AS high_95
FROM glucose_after_meals LEFT JOIN glucose_percentiles USING (subject_id)
