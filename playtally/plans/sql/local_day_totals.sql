WITH minutes AS (
    SELECT DISTINCT user_id, game_id, play_date, clock_minute + INTERVAL 7 HOUR AS local_time FROM kept_events
), utc_days AS (
    SELECT user_id, play_date, count(*) AS minutes FROM minutes GROUP BY ALL
), local_days AS (
    SELECT user_id, local_time::DATE AS local_date, count(*) AS local_minutes,
           count(*) FILTER (hour(local_time) < 7) AS minutes_before_reset
    FROM minutes
    GROUP BY ALL
)
SELECT l.*, coalesce(earlier.minutes, 0) AS utc_minutes_before, coalesce(same.minutes, 0) AS utc_minutes_same,
       local_minutes >= 120 AND utc_minutes_before < 120 AND utc_minutes_same < 120 AS hidden_over_limit
FROM local_days l
LEFT JOIN utc_days earlier ON earlier.user_id = l.user_id AND earlier.play_date = local_date - 1
LEFT JOIN utc_days same ON same.user_id = l.user_id AND same.play_date = local_date
