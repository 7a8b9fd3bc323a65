WITH meals AS (
    SELECT subject_id, time_begin, count(*) AS n_items,
        coalesce(sum(calorie), 0) AS calorie,
        coalesce(sum(total_carb), 0) AS total_carb,
        coalesce(sum(dietary_fiber), 0) AS dietary_fiber,
        coalesce(sum(sugar), 0) AS sugar,
        coalesce(sum(protein), 0) AS protein,
        coalesce(sum(total_fat), 0) AS total_fat,
        avg(gi) AS gi,
        coalesce(sum(gl), 0) AS gl
    FROM clean_food_log
    WHERE time_begin IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT *, (
        SELECT count(*) FROM meals other
        WHERE other.subject_id = meal.subject_id
          AND other.time_begin > meal.time_begin - INTERVAL 2 HOUR
          AND other.time_begin < meal.time_begin + INTERVAL 2 HOUR) AS recent_meals
    FROM meals meal
)
SELECT *, recent_meals = 1 AS isolated FROM counted
