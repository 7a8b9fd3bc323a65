SELECT subject_id, time_begin, high_glucose, unnest(range(6)) AS place,
    unnest(['total_carb', 'sugar', 'protein', 'total_fat', 'gi', 'start_glucose']) AS feature,
    unnest([total_carb, sugar, protein, total_fat, gi, start_glucose]) AS value
FROM high_response_dataset
WHERE NOT held_out
