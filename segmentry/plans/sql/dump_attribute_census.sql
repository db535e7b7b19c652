SELECT kind AS dump, name AS attribute, count(*) AS n_lines, count(*) FILTER (times > 1) AS n_repeated,
       count(*) FILTER (text = '') AS n_empty, max(length(text))::INT AS max_chars
FROM last_values
WHERE origin = 'dump'
GROUP BY ALL
