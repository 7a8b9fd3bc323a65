WITH trended AS (
    SELECT subject_id, ts, glucose, (row_number() OVER series - 1) % 288 AS phase,
        (sum(glucose) OVER (series ROWS BETWEEN 143 PRECEDING AND 143 FOLLOWING)
            + (lag(glucose, 144) OVER series + lead(glucose, 144) OVER series) / 2) / 288 AS trend
    FROM glucose_readings
    WINDOW series AS (PARTITION BY subject_id ORDER BY ts)
    QUALIFY count(*) OVER (PARTITION BY subject_id) >= 576
), pattern AS (
    SELECT subject_id, phase,
        avg(glucose - trend) - avg(avg(glucose - trend)) OVER (PARTITION BY subject_id) AS seasonal
    FROM trended
    GROUP BY subject_id, phase
)
SELECT subject_id, ts, glucose, trend, seasonal, glucose - trend - seasonal AS residual
FROM trended JOIN pattern USING (subject_id, phase)
