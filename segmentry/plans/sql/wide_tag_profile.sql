SELECT user_id, tag_name, slot, count(*) AS n_questions,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) * 100 AS percent
FROM question_tags JOIN tag_vocabulary ON tag = tag_name
GROUP BY user_id, tag_name, slot
