WITH nights AS (
    SELECT subject_id, ts, glucose,
        coalesce(lag(ts) OVER (PARTITION BY subject_id, ts::DATE ORDER BY ts),
                 ts::DATE + INTERVAL 3 HOUR) AS opens
    FROM glucose_readings
    WHERE ts::TIME > TIME '03:00:00' AND ts::TIME < TIME '08:00:00'
), samples AS (
    SELECT * FROM wrist_acc WHERE isfinite(acc_x) AND isfinite(acc_y) AND isfinite(acc_z)
)
SELECT n.subject_id, n.ts, glucose, count(s.ts) AS n_samples,
    avg(acc_x * 2 * 9.81 / 127) AS mean_x,
    avg(acc_y * 2 * 9.81 / 127) AS mean_y,
    avg(acc_z * 2 * 9.81 / 127) AS mean_z
FROM nights n
LEFT JOIN samples s ON s.subject_id = n.subject_id AND s.ts > opens AND s.ts <= n.ts
GROUP BY ALL
