SELECT line_no, user_id, reputation, views, up_votes, down_votes
FROM dump_users
