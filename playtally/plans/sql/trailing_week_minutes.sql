WITH days AS (
    SELECT user_id, play_date, sum(distinct_minutes)::BIGINT AS minutes FROM daily_play_time GROUP BY ALL
)
SELECT d.user_id, d.play_date, d.minutes AS day_minutes,
       sum(e.minutes) FILTER (d.play_date - e.play_date < 7)::BIGINT AS week_minutes,
       count(*) FILTER (d.play_date - e.play_date < 7 AND e.minutes > 0) AS week_active_days,
       coalesce(sum(e.minutes) FILTER (d.play_date - e.play_date >= 7), 0)::BIGINT AS previous_week_minutes
FROM days d
JOIN days e ON e.user_id = d.user_id AND e.play_date BETWEEN d.play_date - 13 AND d.play_date
GROUP BY d.user_id, d.play_date, d.minutes
