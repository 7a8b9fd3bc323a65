WITH sensors AS (
    SELECT b.subject_id, b.ts, glucose,
        avg(value) FILTER (metric = 'hr') AS hr,
        avg(value) FILTER (metric = 'eda') AS eda,
        avg(value) FILTER (metric = 'temp') AS temp,
        avg(value) FILTER (metric = 'acc') AS acc
    FROM reading_buckets b
    LEFT JOIN sensor_samples s ON s.subject_id = b.subject_id AND s.ts > opens AND s.ts <= b.ts
    GROUP BY ALL
), food AS (
    SELECT b.subject_id, ts,
        coalesce(sum(calorie), 0) AS calorie,
        coalesce(sum(total_carb), 0) AS total_carb,
        coalesce(sum(dietary_fiber), 0) AS dietary_fiber,
        coalesce(sum(sugar), 0) AS sugar,
        coalesce(sum(protein), 0) AS protein,
        coalesce(sum(total_fat), 0) AS total_fat,
        coalesce(avg(gi), 0) AS gi,
        coalesce(sum(gl), 0) AS gl
    FROM reading_buckets b
    LEFT JOIN clean_food_log i ON i.subject_id = b.subject_id
        AND time_begin > opens AND time_begin <= ts
    GROUP BY ALL
)
SELECT subject_id, ts,
    ts::DATE + to_minutes(5 * round_even(epoch_us(ts::TIME) / 3e8, 0)::BIGINT) AS ts_rounded,
    * EXCLUDE (subject_id, ts)
FROM sensors JOIN food USING (subject_id, ts)
