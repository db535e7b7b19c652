-- Terms that the other statements build on. row_no is a dump's line_no or a feed's feed_no.
WITH lines AS NOT MATERIALIZED (
    SELECT 'users' AS kind, 'dump' AS origin, line_no AS row_no, raw_line FROM users_dump
    UNION ALL BY NAME
    SELECT 'posts' AS kind, 'dump' AS origin, line_no AS row_no, raw_line FROM posts_dump
    UNION ALL BY NAME
    SELECT DISTINCT 'users' AS kind, 'feed' AS origin, feed_no AS row_no, * EXCLUDE (feed_no) FROM users_feed
    UNION ALL BY NAME
    SELECT DISTINCT 'posts' AS kind, 'feed' AS origin, feed_no AS row_no, * EXCLUDE (feed_no) FROM posts_feed
),

pairs AS NOT MATERIALIZED (
    SELECT kind, origin, row_no, unnest(found) AS pair, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(raw_line, '[^ \t\n\v\f\r="]+="[^"]*"') AS found FROM lines)
),

last_values AS NOT MATERIALIZED (
    SELECT kind, origin, row_no, split_part(pair, '=', 1) AS name,
           arg_max(split_part(pair, '"', 2), place) AS text, count(*) AS times
    FROM pairs
    GROUP BY ALL
),

attributes AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS as_number,
           CASE WHEN regexp_full_match(text, '-?[0-9]{1,18}') THEN try_cast(text AS BIGINT) END AS as_integer,
           CASE WHEN regexp_matches(text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
                THEN try_cast(left(text, 10) AS DATE) END AS as_day
    FROM last_values
),

records AS NOT MATERIALIZED (
    SELECT *
    FROM lines
    LEFT JOIN (
        SELECT kind, origin, row_no,
               map_from_entries(list((name, text))) AS texts,
               map_from_entries(list((name, as_integer))) AS integers,
               map_from_entries(list((name, as_number))) AS numbers,
               map_from_entries(list((name, as_day))) AS dates
        FROM attributes
        GROUP BY ALL
    ) USING (kind, origin, row_no)
),

-- A bad feature is NULL.
users AS NOT MATERIALIZED (
    SELECT *, texts['AccountId'] AS user_id,
           if(texts['Reputation'] <> '', numbers['Reputation'], 0) AS reputation,
           if(texts['CreationDate'] <> '', DATE '2016-12-25' - dates['CreationDate'], 0)::DOUBLE AS account_age_days,
           if(texts['LastAccessDate'] <> '', DATE '2016-12-25' - dates['LastAccessDate'], 0)::DOUBLE AS idle_days,
           if(texts['Views'] <> '', numbers['Views'], 0) AS views,
           if(texts['UpVotes'] <> '', numbers['UpVotes'], 0) AS up_votes,
           if(texts['DownVotes'] <> '', numbers['DownVotes'], 0) AS down_votes
    FROM records
    WHERE kind = 'users' AND texts['AccountId'] <> ''
),

dump_users AS (SELECT row_no AS line_no, * FROM users WHERE origin = 'dump'),

feature_values AS (
    SELECT line_no, user_id, texts, unnest(range(6)) AS place,
           unnest(['Reputation', 'CreationDate', 'LastAccessDate', 'Views', 'UpVotes', 'DownVotes']) AS feature,
           unnest([reputation, account_age_days, idle_days, views, up_votes, down_votes]) AS x
    FROM dump_users
),

masked_users AS (
    SELECT * FROM (
        SELECT *, unnest(['100110', '100011']) AS mask,
               unnest([[reputation, views, up_votes], [reputation, up_votes, down_votes]]) AS raw
        FROM users
    )
    WHERE list_count(raw) = 3
),

scaled_users AS (
    SELECT *, [if(high[i] = 0, 0, (raw[i] - low[i]) / high[i]) FOR i IN [1, 2, 3]] AS f
    FROM masked_users
    JOIN (
        SELECT mask, [min(raw[1]), min(raw[2]), min(raw[3])] AS low, [max(raw[1]), max(raw[2]), max(raw[3])] AS high
        FROM masked_users
        WHERE origin = 'dump'
        GROUP BY mask
    ) USING (mask)
),

labelled_users AS (
    SELECT scaled_users.*, k, cluster_no AS cluster, centroid, list_distance(f, centroid) AS distance
    FROM scaled_users JOIN start_centroids ON feature_set = mask
    QUALIFY row_number() OVER (PARTITION BY origin, row_no, mask, k ORDER BY distance, cluster) = 1
),

dump_segments AS (SELECT row_no AS line_no, * FROM labelled_users WHERE origin = 'dump' AND mask = '100110' AND k = 4),

feed_segments AS (SELECT row_no AS feed_no, * FROM labelled_users WHERE origin = 'feed' AND mask = '100110' AND k = 4),

posts AS NOT MATERIALIZED (
    SELECT *, [list_contains(tags, tag)::INT::DOUBLE FOR tag IN ['scala', 'java', 'php']] AS flags
    FROM (
        SELECT *, texts['Id'] AS post_id, texts['OwnerUserId'] AS user_id,
               coalesce(texts['OwnerUserId'], '') <> '' AND coalesce(texts['PostTypeId'], '1') = '1' AS is_question,
               [lower(tag) FOR tag IN regexp_extract_all(coalesce(texts['Tags'], ''), '(?s)&lt;(.*?)&gt', 1)] AS tags
        FROM records
        WHERE kind = 'posts'
    )
),

dump_posts AS (SELECT row_no AS line_no, * FROM posts WHERE origin = 'dump'),

questions AS (SELECT * FROM dump_posts WHERE is_question),

question_tags AS (SELECT DISTINCT * FROM (SELECT line_no, user_id, unnest(tags) AS tag FROM questions)),

-- The rows with a NULL year cover all of an asker's questions.
yearly_profiles AS (
    SELECT *, [part / greatest(list_sum(counts), 1) * 100 FOR part IN counts] AS f
    FROM (
        SELECT user_id, year, count(*) AS n_questions, [sum(flags[1]), sum(flags[2]), sum(flags[3])] AS counts
        FROM (SELECT *, year(dates['CreationDate'])::INT AS year FROM questions)
        GROUP BY GROUPING SETS ((user_id), (user_id, year))
        HAVING grouping(year) = 1 OR year IS NOT NULL
    )
),

yearly_languages AS (
    SELECT yearly_profiles.*, cluster_no AS cluster
    FROM yearly_profiles JOIN start_centroids ON feature_set = 'language' AND k = len(f)
    QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY list_distance(f, centroid), cluster) = 1
),

profiles AS (SELECT * FROM yearly_languages WHERE year IS NULL),

points AS MATERIALIZED (
    SELECT * FROM user_points WHERE len(features) = 16 AND len([x FOR x IN features IF isfinite(x)]) = 16
),

point_distances AS NOT MATERIALIZED (
    SELECT points.*, k, cluster_no AS cluster, list_distance(features, centroid) AS distance,
           row_number() OVER (PARTITION BY k, point_id ORDER BY distance, cluster) AS place
    FROM points JOIN start_centroids ON feature_set = 'points' AND len(centroid) = len(features)
),

labelled_points AS (SELECT * FROM point_distances WHERE k <= 6 AND place = 1),

-- One row per model, cluster and coordinate. An empty cluster has n = 0 and its mean at the origin.
cluster_means AS (
    SELECT k, cluster, dim::INT AS dim, old_value, count(x) AS n, coalesce(avg(x), 0) AS new_value
    FROM (
        SELECT k, cluster_no AS cluster, unnest(range(16)) AS dim, unnest(centroid) AS old_value
        FROM start_centroids
        WHERE feature_set = 'points' AND k <= 6
    )
    LEFT JOIN (SELECT k, cluster, unnest(range(16)) AS dim, unnest(features) AS x FROM labelled_points)
        USING (k, cluster, dim)
    GROUP BY ALL
)

