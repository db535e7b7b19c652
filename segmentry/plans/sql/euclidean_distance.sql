WITH offsets AS (
    SELECT point_id, x - avg(x) OVER (PARTITION BY dim) AS gap
    FROM (SELECT point_id, unnest(range(16)) AS dim, unnest(features) AS x FROM points)
)
SELECT point_id, sqrt(sum(gap * gap)) AS distance
FROM offsets
GROUP BY point_id
