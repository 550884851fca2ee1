SELECT 'game_time:' || user_id || ':' || game_id || ':' || play_date AS cache_key,
       distinct_minutes::VARCHAR AS cache_value, emitted_at + INTERVAL 86400 SECOND AS expires_at
FROM kept_updates
QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY update_id DESC) = 1 AND expires_at > max(emitted_at) OVER ()
