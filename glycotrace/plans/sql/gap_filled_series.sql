WITH merged AS (
    SELECT subject_id, ts_rounded, avg(COLUMNS(['glucose', 'hr', 'eda', 'temp', 'acc'])),
        sum(COLUMNS(['calorie', 'total_carb', 'dietary_fiber', 'sugar', 'protein', 'total_fat'])),
        coalesce(avg(nullif(gi, 0)), 0) AS gi, sum(gl) AS gl
    FROM aligned_series
    GROUP BY subject_id, ts_rounded
), marks AS (
    SELECT DISTINCT a.subject_id,
        unnest(generate_series(a.ts_rounded, b.ts_rounded, INTERVAL 5 MINUTE)) AS ts_rounded
    FROM merged a
    JOIN merged b ON b.subject_id = a.subject_id
        AND b.ts_rounded BETWEEN a.ts_rounded AND a.ts_rounded + INTERVAL 30 MINUTE
), known AS (
    SELECT subject_id, epoch(ts_rounded) AS t, signal, value
    FROM (UNPIVOT merged ON glucose, hr, eda, temp, acc INTO NAME signal VALUE value)
), bridged AS (
    SELECT m.subject_id, ts_rounded, m.signal,
        if(a.t = b.t, a.value, a.value + (b.value - a.value) * (m.t - a.t) / (b.t - a.t)) AS value
    FROM (
        SELECT *, epoch(ts_rounded) AS t, unnest(['glucose', 'hr', 'eda', 'temp', 'acc']) AS signal
        FROM marks
    ) m
    ASOF JOIN known a ON a.subject_id = m.subject_id AND a.signal = m.signal AND m.t >= a.t
    ASOF JOIN known b ON b.subject_id = m.subject_id AND b.signal = m.signal AND m.t <= b.t
    WHERE b.t - a.t <= 1800
), signals AS (
    PIVOT bridged ON signal IN ('glucose', 'hr', 'eda', 'temp', 'acc') USING max(value)
)
SELECT subject_id, ts_rounded, gl IS NULL AS is_added, signals.* EXCLUDE (subject_id, ts_rounded),
    coalesce(COLUMNS('^(calorie|total_carb|dietary_fiber|sugar|protein|total_fat|gi|gl)$'), 0)
FROM signals
LEFT JOIN merged USING (subject_id, ts_rounded)
