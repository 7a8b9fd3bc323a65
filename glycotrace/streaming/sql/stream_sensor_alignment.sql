SELECT b.subject_id, b.ts,
    count(*) FILTER (metric = 'eda') AS n_eda, count(*) FILTER (metric = 'temp') AS n_temp,
    avg(sample_value) FILTER (metric = 'eda') AS eda,
    avg(sample_value) FILTER (metric = 'temp') AS temp
FROM reading_buckets b
JOIN wrist_signals s ON s.subject_id = b.subject_id AND s.ts > opens AND s.ts <= b.ts
WHERE metric IN ('eda', 'temp') AND isfinite(sample_value)
GROUP BY ALL
