WITH ranked AS (
    SELECT line_no, place, feature, x,
           rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS r
    FROM feature_values
    WHERE line_no NOT IN (SELECT line_no FROM feature_values WHERE x IS NULL)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS pearson,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.r, b.r), NULL) AS spearman
FROM ranked a JOIN ranked b ON a.line_no = b.line_no AND a.place < b.place
GROUP BY feature_a, feature_b
