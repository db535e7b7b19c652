SELECT feed_no, user_id, f[1] AS f0, f[2] AS f1, f[3] AS f2, cluster, distance,
       list_bool_or([raw[i] < low[i] OR raw[i] > high[i] FOR i IN [1, 2, 3]]) AS out_of_range
FROM feed_segments
