SELECT user_id, reputation, views, up_votes, down_votes, if(origin = 'feed', row_no, NULL) AS feed_no
FROM users
WHERE list_count([reputation, views, up_votes, down_votes]) = 4
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY origin = 'feed' DESC, exported_at DESC NULLS LAST, row_no DESC
) = 1
