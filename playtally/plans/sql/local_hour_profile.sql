WITH hours AS (
    SELECT game_id, isodow(event_time + INTERVAL 7 HOUR) AS weekday_no, local_minute // 60 AS local_hour,
           count(DISTINCT (user_id, clock_minute)) AS minutes, count(DISTINCT user_id) AS users
    FROM kept_events
    GROUP BY ALL
), week AS (
    SELECT *, unnest(range(24))::INTEGER AS local_hour
    FROM (SELECT game_id, unnest(range(1, 8))::INTEGER AS weekday_no FROM (SELECT DISTINCT game_id FROM hours))
)
SELECT game_id, weekday_no, local_hour, coalesce(minutes, 0) AS player_minutes, coalesce(users, 0) AS players,
       coalesce(minutes, 0) / sum(minutes) OVER (PARTITION BY game_id) AS minute_share
FROM week
LEFT JOIN hours USING (game_id, weekday_no, local_hour)
