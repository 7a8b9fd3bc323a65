SELECT searched_food, count(*) AS n_items, count(DISTINCT subject_id) AS n_subjects
FROM food_log
WHERE searched_food <> ''
GROUP BY searched_food
