SELECT subject_id, ts, metric, value FROM wrist_samples
UNION ALL
SELECT subject_id, ts, 'acc', acc FROM activity_magnitude
