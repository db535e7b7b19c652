WITH folded AS (
    SELECT user_id,
           list_reduce(
               list(flags ORDER BY line_no),
               lambda a, b: [
                   coalesce(part / nullif((a[1] + b[1]) + (a[2] + b[2]) + (a[3] + a[3]), 0) * 100, 0)
                   FOR part IN [a[1] + b[1], a[2] + b[2], a[3] + a[3]]
               ]
           ) AS a
    FROM questions
    GROUP BY user_id
)
SELECT user_id, n_questions, a[1] AS f0, a[2] AS f1, a[3] AS f2, f[1] AS scala, f[2] AS java, f[3] AS php
FROM folded JOIN profiles USING (user_id)
