SELECT b.subject_id, b.ts, count(acc) AS n_samples, min(acc) AS min_acc, max(acc) AS max_acc,
    median(acc) AS median_acc, stddev_samp(acc) AS std_acc
FROM reading_buckets b
LEFT JOIN activity_magnitude s ON s.subject_id = b.subject_id AND s.ts > opens AND s.ts <= b.ts
GROUP BY ALL
