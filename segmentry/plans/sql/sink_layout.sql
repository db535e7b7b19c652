SELECT mask, k, count(*) AS n_rows
FROM labelled_users
WHERE origin = 'dump'
GROUP BY ALL
