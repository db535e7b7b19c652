SELECT line_no, user_id, f[1] AS f0, f[2] AS f1, f[3] AS f2
FROM dump_segments
