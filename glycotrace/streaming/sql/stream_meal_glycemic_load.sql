WITH items AS (
    SELECT subject_id, f.time_begin + to_days(coalesce(diary_shift_days, 0)) AS time_begin,
        CASE WHEN isfinite(total_carb) THEN total_carb END AS carb,
        CASE WHEN isfinite(gi) THEN gi END AS rating, gi_source
    FROM food_log f
    JOIN assign_gi USING (subject_id, row_no)
    LEFT JOIN participants USING (subject_id)
)
SELECT subject_id, time_begin, count(*) AS n_items,
    count(*) FILTER (gi_source = 'default') AS n_default, coalesce(sum(carb), 0) AS total_carb,
    avg(rating) AS gi, coalesce(sum(carb * rating * 0.01), 0) AS gl
FROM items
WHERE time_begin IS NOT NULL
GROUP BY ALL
