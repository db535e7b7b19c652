SELECT line_no, user_id, reputation, account_age_days, idle_days, views, up_votes, down_votes
FROM dump_users
WHERE line_no NOT IN (SELECT line_no FROM feature_values WHERE x IS NULL)
