SELECT user_id, game_id, user_id || '-' || game_id AS state_key,
       count(DISTINCT record_time::DATE) AS days, count(DISTINCT (record_time::DATE, local_minute)) AS minutes,
       split_part(state_key, '-', 1) AS booked_user_id, split_part(state_key, '-', 2) AS booked_game_id
FROM parsed_records
WHERE reason IS NULL AND (contains(user_id, '-') OR contains(game_id, '-'))
GROUP BY user_id, game_id
