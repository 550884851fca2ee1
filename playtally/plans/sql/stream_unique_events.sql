SELECT DISTINCT user_id, role_id, game_id, event_time, play_date FROM parsed_records WHERE reason IS NULL
