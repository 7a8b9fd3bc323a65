SELECT table_name, subject_id, count(*) AS n_rows
FROM (
    SELECT 'glucose_export' AS table_name, subject_id FROM glucose_export
    UNION ALL SELECT 'wrist_acc', subject_id FROM wrist_acc
    UNION ALL SELECT 'wrist_signals', subject_id FROM wrist_signals
    UNION ALL SELECT 'food_log', subject_id FROM food_log
    UNION ALL SELECT 'diary_gi', subject_id FROM diary_gi
)
WHERE subject_id NOT IN (SELECT subject_id FROM participants)
GROUP BY ALL
