SELECT *
FROM (
    SELECT 'user_game_time:' || user_id || ':' || game_id || ':' || as_of_date AS cache_key,
           json_object('user_id', user_id, 'game_id', game_id, 'distinct_minutes', distinct_minutes)::VARCHAR
               AS cache_value,
           requested_at + INTERVAL 24 HOUR AS expires_at, distinct_minutes AS written_minutes
    FROM lookup_answers
    WHERE match_kind <> 'cache'
    UNION ALL
    SELECT cache_key, cache_value, expires_at, NULL FROM cache_entries
)
QUALIFY row_number() OVER (
    PARTITION BY cache_key ORDER BY expires_at DESC, written_minutes DESC NULLS LAST, cache_value DESC) = 1
