SELECT integers['Id'] AS post_id, integers['PostTypeId'] AS post_type, integers['ParentId'] AS parent_id,
       integers['Score'] AS score, dates['CreationDate'] AS created_on,
       nullif(user_id, '') AS owner_user_id, nullif(texts['Title'], '') AS title,
       len(list_distinct(tags))::INT AS n_tags, coalesce(length(texts['Body']), 0)::INT AS body_chars
FROM dump_posts
WHERE integers['Id'] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY integers['Id'] ORDER BY line_no DESC) = 1
