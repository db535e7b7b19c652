SELECT line_no, feature AS attribute, user_id, texts[feature] AS raw_value,
       if(feature LIKE '%Date', 'bad_date', 'bad_number') AS reason
FROM feature_values
WHERE x IS NULL
