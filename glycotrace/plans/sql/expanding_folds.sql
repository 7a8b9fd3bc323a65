WITH folds AS (
    SELECT subject_id, unnest(range(10))::INT AS fold, count(*) AS n, count(*) // 11 AS size
    FROM forecast_dataset
    GROUP BY subject_id
    HAVING count(*) >= 11
)
SELECT subject_id, fold, n_train, size AS n_validation,
    max(ts) FILTER (pos = n_train - 1) AS train_end_ts,
    max(ts) FILTER (pos = n_train) AS validation_start_ts,
    max(ts) FILTER (pos = n_train + size - 1) AS validation_end_ts
FROM (SELECT *, n - (10 - fold) * size AS n_train FROM folds)
JOIN forecast_dataset USING (subject_id)
GROUP BY ALL
