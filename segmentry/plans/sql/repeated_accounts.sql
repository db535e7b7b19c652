SELECT user_id, count(*) AS n_lines, count(DISTINCT raw_line) AS n_versions,
       count(DISTINCT nullif(texts['Id'], '')) AS n_ids, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM dump_users
GROUP BY user_id
HAVING count(*) > 1
