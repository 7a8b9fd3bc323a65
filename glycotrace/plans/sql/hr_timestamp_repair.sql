WITH samples AS (
    SELECT subject_id, row_no, ts, CASE WHEN isfinite(sample_value) THEN sample_value END AS value,
        hr_minute_stamps AS coarse,
        row_number() OVER (PARTITION BY subject_id ORDER BY row_no) AS pos,
        CASE WHEN row_no = min(row_no) OVER (PARTITION BY subject_id, ts)
            THEN epoch_us(ts) END AS anchor
    FROM wrist_signals LEFT JOIN participants USING (subject_id)
    WHERE metric = 'hr'
), framed AS (
    SELECT *,
        last_value(anchor IGNORE NULLS) OVER past AS t0,
        first_value(anchor IGNORE NULLS) OVER future AS t1,
        max(CASE WHEN anchor IS NOT NULL THEN pos END) OVER past AS p0,
        min(CASE WHEN anchor IS NOT NULL THEN pos END) OVER future AS p1,
        last_value(value IGNORE NULLS) OVER past AS v0,
        first_value(value IGNORE NULLS) OVER future AS v1,
        max(CASE WHEN value IS NOT NULL THEN pos END) OVER past AS q0,
        min(CASE WHEN value IS NOT NULL THEN pos END) OVER future AS q1
    FROM samples
    WINDOW past AS (PARTITION BY subject_id ORDER BY pos),
        future AS (PARTITION BY subject_id ORDER BY pos
                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), scaled AS (
    SELECT *, (t1 - t0)::HUGEINT * (pos - p0) AS done, nullif(p1 - p0, 0) AS span FROM framed
)
SELECT subject_id, row_no,
    CASE WHEN coarse
        THEN make_timestamp((t0 + coalesce(done // span - (done % span < 0)::INT, 0))::BIGINT)
        ELSE ts END AS ts,
    CASE WHEN coarse THEN v0 + coalesce((v1 - v0) * (pos - q0) / nullif(q1 - q0, 0), 0)
        ELSE value END AS hr
FROM scaled
