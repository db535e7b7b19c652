SELECT line_no, (generate_subscripts(tags, 1) - 1)::INT AS pos, post_id, unnest(tags) AS tag
FROM dump_posts
