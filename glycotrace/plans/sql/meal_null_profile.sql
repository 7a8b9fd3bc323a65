WITH items AS (
    SELECT 'clean_food_log' AS data_set, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT calorie, total_carb, dietary_fiber, sugar, protein, total_fat, gi, gl FROM clean_food_log)
), meals AS (
    SELECT 'meal_response' AS data_set, count(*) AS n_rows,
        count(COLUMNS(* EXCLUDE (subject_id, time_begin, recent_meals, high_glucose)))
    FROM meal_response
), counts AS (
    UNPIVOT (SELECT * FROM items UNION ALL BY NAME SELECT * FROM meals)
    ON COLUMNS(* EXCLUDE (data_set, n_rows)) INTO NAME column_name VALUE n_filled
)
SELECT data_set, column_name, n_rows, n_filled, n_rows - n_filled AS n_null FROM counts
