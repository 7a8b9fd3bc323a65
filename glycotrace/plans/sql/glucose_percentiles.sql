SELECT subject_id, count(*) AS n_readings,
    round(quantile_cont(glucose, 0.05), 9) AS p05, round(quantile_cont(glucose, 0.80), 9) AS p80,
    round(quantile_cont(glucose, 0.90), 9) AS p90, round(quantile_cont(glucose, 0.95), 9) AS p95
FROM glucose_readings
GROUP BY subject_id
