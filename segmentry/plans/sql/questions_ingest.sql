SELECT line_no, post_id, user_id, flags[1] AS scala, flags[2] AS java, flags[3] AS php
FROM questions
