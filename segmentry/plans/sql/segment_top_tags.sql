WITH sized AS (
    SELECT user_id, cluster, count(*) OVER (PARTITION BY cluster) AS members, count(*) OVER () AS askers FROM profiles
)
SELECT cluster, (row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, tag))::INT AS rank, tag,
       count(*) AS n_askers, (count(*) / members) / (sum(count(*)) OVER (PARTITION BY tag) / askers) AS lift
FROM (SELECT DISTINCT user_id, tag FROM question_tags) JOIN sized USING (user_id)
WHERE tag NOT IN ('', 'scala', 'java', 'php')
GROUP BY cluster, tag, members, askers
QUALIFY rank <= 10
