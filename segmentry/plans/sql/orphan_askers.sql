WITH listed AS (SELECT texts['Id'] AS id FROM records WHERE kind = 'users' AND origin = 'dump')
SELECT user_id, count(*) AS n_questions, if(user_id IN (SELECT id FROM listed), 'no_account', 'no_user') AS reason
FROM questions
WHERE NOT EXISTS (SELECT 1 FROM dump_users WHERE dump_users.texts['Id'] = questions.user_id)
GROUP BY user_id
