SELECT mask, k, user_id, f[1] AS f0, f[2] AS f1, f[3] AS f2, cluster,
       centroid[1] AS c0, centroid[2] AS c1, centroid[3] AS c2
FROM labelled_users
WHERE origin = 'dump'
