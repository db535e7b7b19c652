SELECT point_id, user_id, cluster, distance,
       lead(cluster) OVER ranking AS second_cluster, lead(distance) OVER ranking AS second_distance
FROM point_distances
WHERE k = 200 AND place <= 2
WINDOW ranking AS (PARTITION BY point_id ORDER BY place)
QUALIFY place = 1
