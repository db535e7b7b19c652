SELECT line_no, post_id, texts['PostTypeId'] AS post_type, user_id, texts['Tags'] AS tags
FROM dump_posts
