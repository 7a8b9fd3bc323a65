SELECT searched_food, food_name, gi, false AS is_new FROM food_matches
UNION ALL
SELECT searched_food, food_name, gi, true
FROM match_review ANTI JOIN food_matches USING (searched_food)
WHERE status = 'matched'
