WITH rises AS (
    SELECT subject_id, time_begin, max(glucose_change) AS rise FROM meal_curves GROUP BY ALL
)
SELECT searched_food, count(*) AS n_meals, count(DISTINCT subject_id) AS n_subjects,
    avg(rise) AS mean_rise, stddev_samp(rise) AS std_rise,
    avg(total_carb) AS mean_carb, avg(gi) AS mean_gi, avg(gl) AS mean_gl
FROM clean_food_log item
JOIN rises USING (subject_id, time_begin)
WHERE searched_food != '' AND rise IS NOT NULL AND NOT EXISTS (
    FROM clean_food_log other
    WHERE other.subject_id = item.subject_id AND other.row_no != item.row_no
      AND other.time_begin > item.time_begin - INTERVAL 3 HOUR
      AND other.time_begin < item.time_begin + INTERVAL 3 HOUR)
GROUP BY ALL
