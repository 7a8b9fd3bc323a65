WITH spans AS (
    SELECT subject_id, metric, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
    FROM all_signals
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, coalesce(s.first_ts <= g.last_ts AND g.first_ts <= s.last_ts, false) AS overlaps_glucose
FROM spans s LEFT JOIN spans g ON g.subject_id = s.subject_id AND g.metric = 'glu'
