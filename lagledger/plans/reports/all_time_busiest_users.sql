SELECT * FROM ${rows_by_user} ORDER BY count DESC, user_id LIMIT 10
