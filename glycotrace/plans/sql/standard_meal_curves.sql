SELECT *
FROM meal_curves
SEMI JOIN (
    SELECT subject_id, time_begin FROM clean_food_log
    WHERE contains(searched_food, 'Partly Skimmed Milk') OR contains(searched_food, 'Frosted Flakes')
) USING (subject_id, time_begin)
