SELECT kind AS dump,
       CASE WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
            WHEN texts IS NULL THEN 'no_attributes'
            WHEN coalesce(texts[if(kind = 'users', 'AccountId', 'OwnerUserId')], '') = '' THEN 'no_key'
            WHEN kind = 'posts' AND texts['PostTypeId'] <> '1' THEN 'not_question'
            WHEN kind = 'users' AND row_no IN (SELECT line_no FROM feature_values WHERE x IS NULL) THEN 'bad_value'
            ELSE 'kept' END AS verdict,
       count(*) AS n_lines, count(DISTINCT raw_line) AS n_distinct, min(row_no) AS first_line_no
FROM records
WHERE origin = 'dump'
GROUP BY dump, verdict
