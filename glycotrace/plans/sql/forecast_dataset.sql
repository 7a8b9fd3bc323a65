WITH complete AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY ts) - 1 AS pos,
        count(*) OVER (PARTITION BY subject_id) AS n
    FROM aligned_series
    WHERE hr + eda + temp + acc IS NOT NULL AND subject_id IN (
        SELECT subject_id FROM participants WHERE NOT coalesce(forecast_excluded, false))
)
SELECT subject_id, pos, ts, CASE WHEN pos < n - (n + 4) // 5 THEN 'train' ELSE 'test' END AS split,
    * EXCLUDE (subject_id, pos, ts, ts_rounded, n)
FROM complete
