WITH counts AS (
    SELECT user_id, game_id, record_time::DATE AS play_date, count(DISTINCT local_minute) AS counted
    FROM parsed_records
    WHERE reason IS NULL
    GROUP BY user_id, game_id, record_time::DATE
), upserted AS (
    SELECT user_id, game_id, play_date, coalesce(counted, distinct_minutes) AS minutes
    FROM daily_play_time
    FULL JOIN counts USING (user_id, game_id, play_date)
)
SELECT request_id, r.user_id, r.game_id,
       coalesce(sum(minutes) FILTER (d.game_id = r.game_id), 0)::BIGINT AS current_game_time,
       coalesce(sum(minutes), 0)::BIGINT AS total_play_time,
       current_game_time < 60 AND total_play_time < 120 AS can_play
FROM limit_checks r
LEFT JOIN upserted d ON d.user_id = r.user_id AND d.play_date = r.as_of_date
GROUP BY request_id, r.user_id, r.game_id
