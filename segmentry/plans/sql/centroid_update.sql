SELECT cluster, dim, n, old_value, new_value,
       sum((new_value - old_value) ** 2) OVER () AS shift, shift < 1e-8 AS converged
FROM cluster_means
WHERE k = 6
