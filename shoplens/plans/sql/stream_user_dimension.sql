SELECT id, login_name, user_level, gender, birthday FROM users_latest
