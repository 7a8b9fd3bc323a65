SELECT subject_id, row_no, ts, CASE WHEN isfinite(sample_value) THEN sample_value END AS temp,
    hour(ts)::INT AS hour_of_day, (isodow(ts) - 1)::INT AS day_of_week,
    quarter(ts)::INT AS quarter_of_year, month(ts)::INT AS month_of_year,
    year(ts)::INT AS calendar_year, dayofyear(ts)::INT AS day_of_year
FROM wrist_signals
WHERE metric = 'temp'
