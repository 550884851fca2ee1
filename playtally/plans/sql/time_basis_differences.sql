WITH by_event_time AS (
    SELECT user_id, game_id, play_date, count(DISTINCT local_minute) AS minutes
    FROM parsed_records
    WHERE reason IS NULL
    GROUP BY ALL
), by_record_time AS (
    SELECT user_id, game_id, record_time::DATE AS play_date, count(DISTINCT local_minute) AS minutes
    FROM parsed_records
    WHERE reason IS NULL
    GROUP BY user_id, game_id, record_time::DATE
)
SELECT user_id, game_id, play_date,
       coalesce(e.minutes, 0) AS minutes_by_event_time, coalesce(r.minutes, 0) AS minutes_by_record_time
FROM by_event_time e
FULL JOIN by_record_time r USING (user_id, game_id, play_date)
WHERE e.minutes IS DISTINCT FROM r.minutes
