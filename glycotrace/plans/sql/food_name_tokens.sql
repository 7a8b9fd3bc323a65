WITH words AS (
    SELECT searched_food, regexp_split_to_array(
        lower(regexp_replace(searched_food, '[()''<>]', '', 'g')), '[\s\v\x{85}\p{Z}]') AS words
    FROM food_vocabulary
)
SELECT searched_food, token, min(place) AS place
FROM (SELECT searched_food, unnest(words) AS token, generate_subscripts(words, 1) AS place FROM words)
WHERE token <> ''
GROUP BY ALL
