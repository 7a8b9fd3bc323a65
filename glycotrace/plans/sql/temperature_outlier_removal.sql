WITH samples AS (
    SELECT subject_id, row_no, ts, CASE WHEN isfinite(sample_value) THEN sample_value END AS temp
    FROM wrist_signals
    WHERE metric = 'temp'
), centred AS (
    SELECT *, CASE WHEN ts IS NOT NULL AND temp IS NOT NULL THEN median(temp) OVER (
        PARTITION BY subject_id ORDER BY ts
        RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 15 MINUTES FOLLOWING
    ) END AS local_median
    FROM samples
)
SELECT *, CASE WHEN local_median IS NULL THEN 'missing'
    WHEN round(abs(temp - local_median), 6) > 5 THEN 'outlier' ELSE 'ok' END AS status
FROM centred
