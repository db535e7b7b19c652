WITH newest AS (
    SELECT *
    FROM posts
    WHERE post_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY origin = 'feed' DESC, exported_at DESC NULLS LAST, row_no DESC
    ) = 1
)
SELECT user_id, count(*) AS n_questions,
       sum(flags[1]) / greatest(sum(list_sum(flags)), 1) * 100 AS scala,
       sum(flags[2]) / greatest(sum(list_sum(flags)), 1) * 100 AS java,
       sum(flags[3]) / greatest(sum(list_sum(flags)), 1) * 100 AS php
FROM newest
WHERE is_question
GROUP BY user_id
