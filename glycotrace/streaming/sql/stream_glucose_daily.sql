SELECT subject_id, ts::DATE AS reading_date, count(*) AS n_readings, avg(glucose) AS mean_glucose,
    min(glucose) AS min_glucose, max(glucose) AS max_glucose,
    count(*) FILTER (glucose >= 180) AS n_high
FROM glucose_readings
GROUP BY ALL
