SELECT call_id, user_id, name FROM api_calls JOIN ${named_users} USING (user_id)
