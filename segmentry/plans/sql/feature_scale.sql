SELECT point_id, dim::INT AS dim,
       if(max(x) OVER alike = 0, 0, (x - min(x) OVER alike) / max(x) OVER alike) AS scaled
FROM (SELECT point_id, unnest(range(16)) AS dim, unnest(features) AS x FROM points)
WINDOW alike AS (PARTITION BY dim)
