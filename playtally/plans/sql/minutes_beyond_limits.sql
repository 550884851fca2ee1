WITH in_game AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, play_date, game_id ORDER BY clock_minute) <= 60
                  AS under_game_limit
    FROM (SELECT DISTINCT user_id, game_id, play_date, clock_minute FROM kept_events)
), in_day AS (
    SELECT *, under_game_limit AND row_number() OVER (
                  PARTITION BY user_id, play_date, under_game_limit ORDER BY clock_minute, game_id) <= 120 AS allowed
    FROM in_game
)
SELECT user_id, game_id, play_date, count(*) AS played_minutes,
       count(*) FILTER (allowed) AS allowed_minutes, count(*) FILTER (NOT allowed) AS excess_minutes
FROM in_day
GROUP BY ALL
