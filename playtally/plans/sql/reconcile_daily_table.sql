WITH recounted AS (
    SELECT user_id, game_id, play_date, count(DISTINCT clock_minute) AS recounted_minutes
    FROM parsed_records
    WHERE reason IS NULL
    GROUP BY ALL
)
SELECT user_id, game_id, play_date, distinct_minutes::BIGINT AS stored_minutes, recounted_minutes,
       CASE WHEN distinct_minutes IS NULL THEN 'missing_in_table'
            WHEN recounted_minutes IS NULL THEN 'missing_in_topic'
            WHEN distinct_minutes < recounted_minutes THEN 'stored_lower'
            ELSE 'stored_higher' END AS status
FROM daily_play_time
FULL JOIN recounted USING (user_id, game_id, play_date)
WHERE distinct_minutes IS DISTINCT FROM recounted_minutes
  AND play_date BETWEEN (SELECT min(record_time)::DATE FROM topic_records)
                    AND (SELECT max(play_date) FROM daily_play_time)
