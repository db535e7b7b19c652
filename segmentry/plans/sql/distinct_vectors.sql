SELECT min(point_id) AS first_point_id, count(*) AS n_points, count(DISTINCT nullif(user_id, '')) AS n_users
FROM points
GROUP BY features
