SELECT line_no, user_id, cluster, distance, sqrt(avg(distance * distance) OVER (PARTITION BY cluster)) AS radius
FROM dump_segments
QUALIFY distance > 3 * radius
