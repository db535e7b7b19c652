WITH earlier AS (SELECT user_id, arg_max(cluster, line_no) AS cluster FROM dump_segments GROUP BY user_id),
later AS (
    SELECT user_id, first(cluster ORDER BY exported_at DESC NULLS LAST, feed_no DESC) AS cluster
    FROM feed_segments
    GROUP BY user_id
)
SELECT coalesce(earlier.cluster, -1) AS from_cluster, coalesce(later.cluster, earlier.cluster) AS to_cluster,
       count(*) AS n_accounts
FROM earlier FULL JOIN later USING (user_id)
GROUP BY ALL
