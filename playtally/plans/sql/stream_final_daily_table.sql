WITH emitted AS (
    SELECT user_id, game_id, play_date, count(DISTINCT clock_minute) AS distinct_minutes,
           play_date + INTERVAL 7 HOUR AS window_start, play_date + INTERVAL 31 HOUR AS window_end
    FROM parsed_records
    WHERE reason IS NULL
      AND play_date + INTERVAL 86405 SECOND <= (SELECT max(event_time) FROM parsed_records WHERE reason IS NULL)
    GROUP BY user_id, game_id, play_date
)
SELECT * FROM emitted
UNION ALL BY NAME
SELECT * FROM daily_play_time ANTI JOIN emitted USING (user_id, game_id, play_date)
