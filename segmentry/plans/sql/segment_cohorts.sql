SELECT coalesce(year(dates['CreationDate']), -1)::INT AS cohort, cluster, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share,
       avg(DATE '2016-12-25' - dates['LastAccessDate']) AS mean_idle_days
FROM dump_segments
GROUP BY cohort, cluster
