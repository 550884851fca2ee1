SELECT * EXCLUDE (requested_at), current_game_time < 60 AND total_play_time < 120 AS can_play FROM judged_checks
