SELECT u.cluster AS activity_cluster, coalesce(p.cluster, -1) AS language_cluster, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY activity_cluster) AS share
FROM dump_segments u LEFT JOIN profiles p ON p.user_id = u.texts['Id']
GROUP BY activity_cluster, language_cluster
