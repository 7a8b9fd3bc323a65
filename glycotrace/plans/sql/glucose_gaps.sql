SELECT subject_id, lag(ts) OVER (PARTITION BY subject_id ORDER BY ts) AS gap_start, ts AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    round_even(gap_seconds / 300, 0)::BIGINT - 1 AS n_missing
FROM glucose_readings
QUALIFY gap_seconds >= 450
