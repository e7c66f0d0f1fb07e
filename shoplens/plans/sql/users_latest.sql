SELECT id, login_name, user_level, gender, birthday, versions FROM users_latest
