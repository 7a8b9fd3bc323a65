SELECT subject_id, 'glu' AS metric, row_no, ts, glucose AS value FROM glucose_readings
UNION ALL SELECT subject_id, 'acc', row_no, ts, acc_x FROM wrist_acc
UNION ALL SELECT subject_id, 'food', row_no, time_begin, total_carb FROM food_log
UNION ALL SELECT subject_id, metric, row_no, ts, sample_value FROM wrist_signals
    WHERE metric IN ('hr', 'eda', 'temp', 'bvp', 'ibi')
