WITH labels AS (SELECT user_id, year, cluster FROM yearly_languages WHERE year IS NOT NULL),
moves AS (
    SELECT coalesce(later.year, earlier.year + 1) AS year,
           coalesce(earlier.cluster, -1) AS from_cluster, coalesce(later.cluster, -1) AS to_cluster
    FROM labels earlier FULL JOIN labels later ON earlier.user_id = later.user_id AND earlier.year + 1 = later.year
)
SELECT year, from_cluster, to_cluster, count(*) AS n_owners
FROM moves
WHERE year IN (SELECT year FROM labels)
GROUP BY ALL
