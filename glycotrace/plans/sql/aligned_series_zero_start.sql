SELECT subject_id, ts,
    5 * round_even((epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY subject_id)) / 3e8, 0)::BIGINT
        AS elapsed_minutes,
    * EXCLUDE (subject_id, ts, ts_rounded)
FROM aligned_series
