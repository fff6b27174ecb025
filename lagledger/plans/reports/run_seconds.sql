SELECT audit_id, time_to_finish, round(time_to_finish / 1000)::BIGINT AS time_taken FROM query_audit
