SELECT b.subject_id, b.ts, metric, count(*) AS n_samples,
    min(value) AS min_value, max(value) AS max_value,
    median(value) AS median_value, stddev_samp(value) AS std_value
FROM reading_buckets b
JOIN wrist_samples s ON s.subject_id = b.subject_id AND s.ts > opens AND s.ts <= b.ts
WHERE value IS NOT NULL
GROUP BY ALL
