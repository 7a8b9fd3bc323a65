WITH found AS (
    SELECT f.*, m.searched_food IS NOT NULL AS is_match, food_name, m.gi AS matched_gi, gi_class
    FROM food_log f
    LEFT JOIN food_matches m ON m.searched_food = nullif(f.searched_food, '')
    LEFT JOIN food_guesses g ON g.searched_food = nullif(f.searched_food, '')
        AND gi_class IN ('High', 'Med', 'Low')
)
SELECT subject_id, row_no, time_begin,
    CASE WHEN is_match THEN food_name ELSE coalesce(gi_class, 'High') END AS gi_food,
    CASE WHEN is_match THEN CASE WHEN NOT isnan(matched_gi) THEN matched_gi END
        WHEN gi_class = 'Low' THEN 28 WHEN gi_class = 'Med' THEN 62 ELSE 85 END AS gi,
    CASE WHEN is_match THEN 'match' WHEN gi_class IS NULL THEN 'default' ELSE 'guess' END AS gi_source
FROM found
