WITH pairs AS (
    SELECT subject_id, f.row_no IS NOT NULL AS item, r.row_no IS NOT NULL AS rating,
        f.time_begin IS NOT DISTINCT FROM r.time_begin AS same_time
    FROM food_log f FULL JOIN diary_gi r USING (subject_id, row_no)
)
SELECT subject_id, count(*) FILTER (item) AS n_items, count(*) FILTER (rating) AS n_ratings,
    count(*) FILTER (item AND rating AND same_time) AS n_agree,
    count(*) FILTER (item AND rating AND NOT same_time) AS n_time_differs,
    count(*) FILTER (NOT rating) AS n_unrated, count(*) FILTER (NOT item) AS n_extra,
    bool_and(item AND rating AND same_time) AS lined_up
FROM pairs
GROUP BY subject_id
