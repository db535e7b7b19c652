SELECT line_no, user_id, account_age_days, idle_days
FROM dump_users
WHERE account_age_days IS NOT NULL AND idle_days IS NOT NULL
