SELECT user_id, first_name || ' ' || last_name AS name FROM users
