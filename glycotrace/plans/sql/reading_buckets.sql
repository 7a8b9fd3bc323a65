SELECT subject_id, ts, glucose,
    coalesce(lag(ts) OVER (PARTITION BY subject_id ORDER BY ts), ts - INTERVAL 5 MINUTE) AS opens
FROM glucose_readings
