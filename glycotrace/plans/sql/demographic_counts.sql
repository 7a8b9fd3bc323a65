SELECT 'gender' AS attribute, gender, NULL::DOUBLE AS hba1c, count(*) AS n_participants
FROM participants WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'hba1c', NULL, hba1c, count(*) FROM participants WHERE isfinite(hba1c) GROUP BY hba1c
