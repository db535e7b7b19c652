WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM question_tags WHERE tag <> '')
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM counted a JOIN counted b ON a.line_no = b.line_no AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
