WITH logs AS (
    SELECT line_no, user_id, feature, sign(x) * ln(1 + abs(x)) AS y
    FROM feature_values
    WHERE feature NOT LIKE '%Date'
    QUALIFY count(x) OVER (PARTITION BY line_no) = 4
),
scores AS (
    SELECT *, if(min(y) OVER alike = max(y) OVER alike, 0, (y - avg(y) OVER alike) / stddev_pop(y) OVER alike) AS z
    FROM logs
    WINDOW alike AS (PARTITION BY feature)
)
SELECT line_no, user_id,
       max(z) FILTER (feature = 'Reputation') AS reputation, max(z) FILTER (feature = 'Views') AS views,
       max(z) FILTER (feature = 'UpVotes') AS up_votes, max(z) FILTER (feature = 'DownVotes') AS down_votes
FROM scores
GROUP BY ALL
