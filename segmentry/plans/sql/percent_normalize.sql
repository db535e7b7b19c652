SELECT line_no, user_id, flags[1] / total * 100 AS scala, flags[2] / total * 100 AS java, flags[3] / total * 100 AS php
FROM (SELECT *, greatest(list_sum(flags), 1) AS total FROM questions)
