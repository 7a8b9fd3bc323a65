WITH series AS (
    SELECT subject_id, row_number() OVER (PARTITION BY subject_id ORDER BY ts) AS pos,
        count(*) OVER whole AS n,
        CASE WHEN min(glucose) OVER whole < max(glucose) OVER whole
            THEN glucose - avg(glucose) OVER whole END AS deviation
    FROM glucose_readings
    WINDOW whole AS (PARTITION BY subject_id)
), products AS (
    SELECT a.subject_id, a.n, lag_no, sum(a.deviation * b.deviation) AS product
    FROM (SELECT *, unnest(range(151))::INT AS lag_no FROM series) a
    JOIN series b ON b.subject_id = a.subject_id AND b.pos = a.pos - lag_no
    GROUP BY ALL
), correlations AS (
    SELECT *, product / first_value(product) OVER (PARTITION BY subject_id ORDER BY lag_no) AS acf
    FROM products
)
SELECT subject_id, lag_no, acf,
    CASE WHEN acf IS NULL THEN NULL WHEN lag_no = 0 THEN 0 ELSE 1.959964 * sqrt((1 + 2 *
        sum(CASE WHEN lag_no > 0 THEN acf * acf ELSE 0 END) OVER (PARTITION BY subject_id
            ORDER BY lag_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / n) END AS band
FROM correlations
