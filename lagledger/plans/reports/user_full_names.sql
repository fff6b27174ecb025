SELECT user_id, name FROM ${named_users}
