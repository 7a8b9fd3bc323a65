WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, metric ORDER BY row_no)
        <= round(0.8 * count(*) OVER (PARTITION BY subject_id, metric)) AS train
    FROM all_signals
)
SELECT subject_id, metric, count(*) FILTER (train) AS n_train, count(*) FILTER (NOT train) AS n_test,
    max(row_no) FILTER (train) AS last_train_row_no,
    min(row_no) FILTER (NOT train) AS first_test_row_no
FROM marked
GROUP BY ALL
