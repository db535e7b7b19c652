SELECT k, sum((new_value - old_value) ** 2) AS shift, shift < 1e-8 AS converged
FROM cluster_means
GROUP BY k
