SELECT subject_id, row_no, ts, metric,
    CASE WHEN isfinite(sample_value) THEN sample_value END AS value
FROM wrist_signals
WHERE metric <> 'hr'
UNION ALL
SELECT subject_id, row_no, ts, 'hr', hr FROM hr_timestamp_repair
