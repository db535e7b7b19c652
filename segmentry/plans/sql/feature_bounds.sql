SELECT feature, count(x) AS n, count(*) - count(x) AS n_bad, count(*) FILTER (x = 0) AS n_zero,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS stddev_value
FROM feature_values
GROUP BY feature
