SELECT user_id, game_id, play_date, user_id || '-' || game_id AS state_key, minutes,
       to_json(minutes)::VARCHAR AS minutes_json, len(minutes) AS distinct_minutes
FROM (SELECT user_id, game_id, play_date, list_sort(list(DISTINCT local_minute)) AS minutes
      FROM kept_events GROUP BY ALL)
