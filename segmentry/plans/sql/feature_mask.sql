SELECT line_no, user_id, reputation, up_votes, down_votes
FROM dump_users
WHERE reputation IS NOT NULL AND up_votes IS NOT NULL AND down_votes IS NOT NULL
