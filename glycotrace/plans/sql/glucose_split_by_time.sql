WITH marked AS (
    SELECT subject_id, ts, glucose,
        CASE WHEN ts < (min(ts) OVER (PARTITION BY subject_id))::DATE + INTERVAL 5 DAY
            THEN 'train' ELSE 'test' END AS split
    FROM glucose_readings
)
SELECT *, avg(glucose) FILTER (split = 'train') OVER (PARTITION BY subject_id) AS baseline
FROM marked
