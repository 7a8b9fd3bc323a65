SELECT subject_id, ts, TRY_CAST(glucose_text AS DOUBLE) AS glucose, row_no
FROM glucose_export
WHERE event_type = 'EGV' AND ts IS NOT NULL
  AND regexp_full_match(glucose_text, ' *[0-9]+(\.[0-9]+)? *')
QUALIFY row_number() OVER (PARTITION BY subject_id, ts ORDER BY row_no) = 1
