SELECT a.high_glucose, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_meals,
    avg(a.value) AS mean_a, avg(b.value) AS mean_b,
    stddev_samp(a.value) AS std_a, stddev_samp(b.value) AS std_b,
    covar_samp(a.value, b.value) AS covariance,
    CASE WHEN std_a >= 1e-9 AND std_b >= 1e-9 THEN corr(a.value, b.value) END AS correlation
FROM meal_features a JOIN meal_features b USING (subject_id, time_begin)
WHERE a.place < b.place
GROUP BY a.high_glucose, a.feature, b.feature
