WITH hits AS (
    SELECT t.*, catalog_row
    FROM food_name_tokens t
    LEFT JOIN (SELECT *, lower(food_name) AS text FROM gi_catalog) ON contains(text, token)
), ranked AS (
    SELECT searched_food, token, place, row_number() OVER (
        PARTITION BY searched_food ORDER BY count(catalog_row) DESC, place DESC) AS priority
    FROM hits
    GROUP BY searched_food, token, place
), covered AS (
    SELECT searched_food, catalog_row, priority AS n_kept
    FROM hits JOIN ranked USING (searched_food, token)
    WHERE catalog_row IS NOT NULL
    QUALIFY priority = row_number() OVER (PARTITION BY searched_food, catalog_row ORDER BY priority)
), best AS (
    SELECT * FROM covered
    QUALIFY row_number() OVER (PARTITION BY searched_food ORDER BY n_kept DESC, catalog_row) = 1
)
SELECT searched_food, count(token)::INT AS n_tokens,
    coalesce(list(token ORDER BY place) FILTER (priority <= n_kept), []) AS kept_tokens,
    catalog_row, food_name,
    CASE WHEN 2 * n_kept > count(token) THEN 'matched' WHEN n_kept > 0 THEN 'unsure'
        ELSE 'unmatched' END AS status
FROM food_vocabulary
LEFT JOIN ranked USING (searched_food)
LEFT JOIN best USING (searched_food)
LEFT JOIN gi_catalog USING (catalog_row)
GROUP BY searched_food, catalog_row, food_name, n_kept
