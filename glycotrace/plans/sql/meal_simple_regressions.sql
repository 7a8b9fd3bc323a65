WITH points AS (
    SELECT subject_id, 'rise_on_carbs' AS model, total_carb AS x, diff_glucose AS y
    FROM glucose_after_meals
    UNION ALL
    SELECT subject_id, 'peak_on_start', glu_at_first_meal, max_glu_post_meal
    FROM glucose_between_meals
)
SELECT subject_id, model, count(*) AS n_meals,
    CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_slope(y, x) END AS slope,
    CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_intercept(y, x) END AS intercept
FROM points
WHERE y IS NOT NULL
GROUP BY subject_id, model
