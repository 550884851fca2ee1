WITH periods AS (
    SELECT *, date_trunc(grain, play_date)::DATE AS period_start
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM daily_play_time WHERE distinct_minutes > 0)
)
SELECT grain, period_start, game_id, sum(distinct_minutes)::BIGINT AS total_minutes, count(DISTINCT user_id) AS players,
       count(DISTINCT (user_id, play_date)) AS player_days,
       count(*) FILTER (distinct_minutes >= 60) AS rows_at_game_limit
FROM periods
GROUP BY GROUPING SETS ((grain, period_start, game_id), (grain, period_start))
