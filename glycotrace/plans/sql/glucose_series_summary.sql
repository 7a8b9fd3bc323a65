SELECT subject_id, gender, CASE WHEN isfinite(p.hba1c) THEN p.hba1c END AS hba1c,
    count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts, avg(glucose) AS mean_glucose,
    min(glucose) AS min_glucose, max(glucose) AS max_glucose,
    max(glucose) - min(glucose) AS glucose_range, (max(glucose) + min(glucose)) / 2 AS midpoint
FROM glucose_readings LEFT JOIN participants p USING (subject_id)
GROUP BY ALL
