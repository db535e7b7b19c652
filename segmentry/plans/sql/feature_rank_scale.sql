SELECT line_no, user_id,
       percent_rank() OVER (ORDER BY reputation) AS reputation, percent_rank() OVER (ORDER BY views) AS views,
       percent_rank() OVER (ORDER BY up_votes) AS up_votes, percent_rank() OVER (ORDER BY down_votes) AS down_votes
FROM dump_users
WHERE list_count([reputation, views, up_votes, down_votes]) = 4
