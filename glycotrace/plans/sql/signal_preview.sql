SELECT subject_id, metric,
    (row_number() OVER (PARTITION BY subject_id, metric ORDER BY row_no))::INT AS place,
    row_no, ts, CASE WHEN isfinite(value) THEN value END AS shown_value
FROM all_signals
QUALIFY place <= 3
