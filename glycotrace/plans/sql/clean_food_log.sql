WITH parsed AS (
    SELECT f.* REPLACE (
            CASE WHEN isfinite(calorie) THEN calorie END AS calorie,
            CASE WHEN isfinite(total_carb) THEN total_carb END AS total_carb,
            CASE WHEN isfinite(dietary_fiber) THEN dietary_fiber END AS dietary_fiber,
            CASE WHEN isfinite(sugar) THEN sugar END AS sugar,
            CASE WHEN isfinite(protein) THEN protein END AS protein,
            CASE WHEN isfinite(total_fat) THEN total_fat END AS total_fat,
            CASE WHEN regexp_full_match(log_date, '\d{4}-\d\d-\d\d')
                  AND regexp_full_match(time_end, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN try_strptime(log_date || ' ' || time_end,
                                  ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
            END AS time_end),
        CASE WHEN isfinite(r.gi) THEN r.gi END AS gi,
        to_days(coalesce(p.diary_shift_days, 0)) AS shift
    FROM food_log f
    LEFT JOIN diary_gi r ON r.subject_id = f.subject_id AND r.row_no = f.row_no
        AND r.time_begin IS NOT DISTINCT FROM f.time_begin
    LEFT JOIN participants p ON p.subject_id = f.subject_id
)
SELECT subject_id, row_no, parsed.time_begin + shift AS time_begin,
    coalesce(parsed.time_end, CASE WHEN parsed.time_begin IS NOT NULL
        THEN min(parsed.time_end) OVER (PARTITION BY subject_id, parsed.time_begin) END
    ) + shift AS time_end,
    logged_food, amount, unit, coalesce(searched_food, '') AS searched_food,
    calorie, total_carb, dietary_fiber, sugar, protein, total_fat, gi, total_carb * gi * 0.01 AS gl
FROM parsed
