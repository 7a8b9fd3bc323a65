WITH tokens AS (
    SELECT *, count(*) OVER (PARTITION BY searched_food) AS n_tokens FROM food_name_tokens
)
SELECT searched_food, catalog_row, food_name
FROM tokens JOIN (SELECT *, lower(food_name) AS text FROM gi_catalog) ON contains(text, token)
GROUP BY searched_food, catalog_row, food_name, n_tokens
HAVING count(*) = n_tokens
