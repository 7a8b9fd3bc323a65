WITH slices AS (
    SELECT subject_id, min(ts)::DATE + INTERVAL 3 DAY AS opens,
        min(ts)::DATE + INTERVAL 5 DAY AS closes
    FROM glucose_readings
    GROUP BY ALL
), entries AS (
    SELECT subject_id, 'reading' AS kind, ts, glucose,
        glucose - lag(glucose) OVER (PARTITION BY subject_id ORDER BY ts) AS glucose_diff
    FROM glucose_readings JOIN slices USING (subject_id)
    WHERE ts >= opens AND ts < closes
    UNION ALL
    SELECT subject_id, 'meal', time_begin, NULL, NULL
    FROM meal_totals JOIN slices USING (subject_id)
    WHERE time_begin BETWEEN opens AND closes
), bands AS (
    SELECT subject_id,
        1.1 * min(glucose) - 0.1 * max(glucose) AS band_low,
        1.1 * max(glucose) - 0.1 * min(glucose) AS band_high,
        1.1 * min(glucose_diff) - 0.1 * max(glucose_diff) AS diff_band_low,
        1.1 * max(glucose_diff) - 0.1 * min(glucose_diff) AS diff_band_high
    FROM entries
    GROUP BY ALL
)
SELECT * FROM entries JOIN bands USING (subject_id)
