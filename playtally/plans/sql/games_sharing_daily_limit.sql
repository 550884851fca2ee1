WITH played AS (
    SELECT *, sum(distinct_minutes) OVER (PARTITION BY user_id, play_date) >= 120 AS blocked,
           count(*) OVER (PARTITION BY game_id) AS game_days
    FROM daily_play_time
    WHERE distinct_minutes > 0
)
SELECT a.game_id AS game_a, b.game_id AS game_b, count(*) AS shared_days, count(DISTINCT a.user_id) AS shared_users,
       count(*) FILTER (a.blocked) AS blocked_days,
       count(*) / (max(a.game_days) + max(b.game_days) - count(*)) AS overlap
FROM played a
JOIN played b ON a.user_id = b.user_id AND a.play_date = b.play_date AND a.game_id < b.game_id
GROUP BY a.game_id, b.game_id
