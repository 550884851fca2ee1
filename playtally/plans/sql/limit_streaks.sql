WITH days AS (
    SELECT user_id, play_date, sum(distinct_minutes) AS minutes
    FROM daily_play_time
    GROUP BY user_id, play_date
    HAVING max(distinct_minutes) >= 60 OR sum(distinct_minutes) >= 120
), starts AS (
    SELECT *, lag(play_date) OVER (PARTITION BY user_id ORDER BY play_date) IS DISTINCT FROM play_date - 1 AS is_first
    FROM days
), runs AS (
    SELECT *, max(play_date) FILTER (is_first) OVER (PARTITION BY user_id ORDER BY play_date) AS first_date FROM starts
)
SELECT user_id, first_date, max(play_date) AS last_date, count(*) AS streak_days, sum(minutes)::BIGINT AS total_minutes,
       max(play_date) = (SELECT max(play_date) FROM daily_play_time) AS is_ongoing
FROM runs
GROUP BY user_id, first_date
