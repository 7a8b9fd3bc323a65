WITH ranges AS (
    SELECT subject_id, unnest([0] || range(60, 191, 10))::INT AS range_low,
        unnest(range(60, 201, 10))::INT AS range_high
    FROM (SELECT DISTINCT subject_id FROM glucose_readings)
)
SELECT subject_id, range_low, range_high,
    count(*) FILTER (glucose > range_low AND glucose <= range_high) AS n_readings,
    n_readings / nullif(count(*) FILTER (glucose > 0 AND glucose <= 200), 0) AS share
FROM ranges JOIN glucose_readings USING (subject_id)
GROUP BY subject_id, range_low, range_high
