WITH points AS (
    SELECT subject_id, time_begin, offset_minutes, arg_min(glucose_change, ts) AS change
    FROM meal_curves
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT subject_id, offset_minutes, list(change ORDER BY time_begin) AS glucose_changes,
    count(change) AS n_curves, avg(change) AS mean_change
FROM (SELECT DISTINCT subject_id, offset_minutes FROM points)
JOIN meal_totals USING (subject_id)
LEFT JOIN points USING (subject_id, time_begin, offset_minutes)
GROUP BY ALL
