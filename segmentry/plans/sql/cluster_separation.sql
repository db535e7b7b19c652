WITH means AS (SELECT k, cluster, list(new_value ORDER BY dim) AS mean FROM cluster_means GROUP BY ALL),
clusters AS (
    SELECT k, cluster, mean, count(*) AS n, avg(list_distance(features, mean)) AS scatter
    FROM labelled_points JOIN means USING (k, cluster)
    GROUP BY ALL
)
SELECT a.k, a.cluster, a.n, a.scatter, b.cluster AS rival,
       (a.scatter + b.scatter) / list_distance(a.mean, b.mean) AS overlap
FROM clusters a LEFT JOIN clusters b ON a.k = b.k AND a.cluster <> b.cluster
QUALIFY row_number() OVER (PARTITION BY a.k, a.cluster ORDER BY overlap DESC, rival) = 1
