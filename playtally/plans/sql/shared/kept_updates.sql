SELECT DISTINCT * FROM daily_updates WHERE user_id IS NOT NULL AND game_id IS NOT NULL
