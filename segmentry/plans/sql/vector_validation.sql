SELECT point_id, user_id,
       CASE WHEN features IS NULL THEN 'null_vector'
            WHEN len(features) <> 16 THEN 'wrong_length'
            WHEN list_count(features) < 16 THEN 'null_element'
            ELSE 'not_finite' END AS reason,
       len(features)::INT AS n_elements,
       CASE WHEN len(features) = 16 THEN coalesce(
           list_position([x IS NULL FOR x IN features], true), list_position([isfinite(x) FOR x IN features], false)
       ) - 1 END::INT AS first_bad_dim
FROM user_points
WHERE point_id NOT IN (SELECT point_id FROM points)
