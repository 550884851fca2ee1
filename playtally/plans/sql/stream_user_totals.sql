WITH counts AS (
    SELECT *
    FROM (SELECT * FROM kept_updates UNION ALL BY NAME SELECT * FROM daily_play_time)
    QUALIFY row_number() OVER (PARTITION BY user_id, game_id, play_date ORDER BY update_id DESC NULLS LAST) = 1
)
SELECT user_id, play_date, sum(distinct_minutes)::BIGINT AS total_play_time,
       count(*) FILTER (distinct_minutes >= 60) AS games_at_limit, total_play_time >= 120 AS all_games_blocked,
       max(update_id) AS last_update_id
FROM counts
GROUP BY user_id, play_date
HAVING last_update_id IS NOT NULL
