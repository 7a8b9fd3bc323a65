WITH samples AS (
    SELECT subject_id, metric, row_no, ts, value FROM wrist_samples
    WHERE metric IN ('hr', 'eda', 'temp', 'bvp', 'ibi')
    UNION ALL
    SELECT subject_id, 'acc', row_no, ts, acc FROM activity_magnitude
), compared AS (
    SELECT b.subject_id, b.ts, metric, value,
        value - lag(value) OVER (bucket ORDER BY s.ts, row_no) AS step,
        abs(value - median(value) OVER bucket) AS deviation
    FROM reading_buckets b
    JOIN samples s ON s.subject_id = b.subject_id AND s.ts > opens AND s.ts <= b.ts
    WHERE value IS NOT NULL
    WINDOW bucket AS (PARTITION BY b.subject_id, b.ts, metric)
)
SELECT subject_id, ts, metric, count(*) AS n_samples, avg(value) AS mean_value,
    sqrt(avg(step * step)) AS rmssd, median(deviation) AS mad_value
FROM compared
GROUP BY ALL
