SELECT point_id, cluster, distance, place = 1 AS nearest
FROM point_distances
WHERE k = 6
