SELECT tag AS tag_name, (row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, tag) - 1)::INT AS slot,
       count(DISTINCT user_id) AS n_askers, count(*) AS n_questions
FROM question_tags
WHERE tag <> ''
GROUP BY tag
QUALIFY slot < 100
