WITH scored AS (
    SELECT feature, round(value, 6) AS score, high_glucose AS high FROM meal_features
), candidates AS (
    SELECT feature, cutoff,
        count(*) FILTER (high AND score >= cutoff) AS tp,
        count(*) FILTER (NOT high AND score >= cutoff) AS fp,
        count(*) FILTER (high AND score < cutoff) AS fn,
        count(*) FILTER (NOT high AND score < cutoff) AS tn
    FROM (SELECT DISTINCT feature, score AS cutoff FROM scored) JOIN scored USING (feature)
    GROUP BY ALL
), areas AS (
    SELECT feature, avg((sign(a.score - b.score) + 1) / 2) AS auc
    FROM scored a JOIN scored b USING (feature)
    WHERE a.high AND NOT b.high
    GROUP BY feature
)
SELECT candidates.*, tp / (tp + fn) AS sensitivity, tn / (tn + fp) AS specificity, auc
FROM candidates JOIN areas USING (feature)
QUALIFY row_number() OVER (
    PARTITION BY feature ORDER BY tp * (tn + fp) + tn * (tp + fn) DESC, cutoff DESC) = 1
