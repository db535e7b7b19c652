SELECT cluster, (row_number() OVER (PARTITION BY cluster ORDER BY distance, line_no))::INT AS rank,
       line_no, user_id, texts['DisplayName'] AS display_name, distance
FROM dump_segments
QUALIFY rank <= 10
