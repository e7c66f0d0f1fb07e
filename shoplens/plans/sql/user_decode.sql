SELECT entry_id, pos, ingest_ts, op, id, login_name, user_level, gender, birthday FROM user_versions
