SELECT cluster, feature, count(*) AS n, min(x) AS min_value, avg(x) AS mean_value, median(x) AS median_value,
       max(x) AS max_value, sum(x) / nullif(sum(sum(x)) OVER (PARTITION BY feature), 0) AS share_of_total
FROM (SELECT cluster, unnest(['Reputation', 'Views', 'UpVotes']) AS feature, unnest(raw) AS x FROM dump_segments)
GROUP BY cluster, feature
