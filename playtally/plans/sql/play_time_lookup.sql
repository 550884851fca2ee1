SELECT request_id, user_id, game_id, distinct_minutes, match_kind FROM lookup_answers
