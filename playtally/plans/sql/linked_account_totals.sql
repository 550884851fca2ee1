WITH played AS (
    SELECT * FROM kept_events JOIN grouped_accounts USING (user_id) WHERE group_size > 1
), alone AS (
    SELECT group_id, play_date, user_id, max(minutes) >= 60 OR sum(minutes) >= 120 AS reached
    FROM (SELECT group_id, play_date, user_id, game_id, count(DISTINCT clock_minute) AS minutes
          FROM played GROUP BY ALL)
    GROUP BY ALL
), together AS (
    SELECT group_id, play_date, sum(minutes)::BIGINT AS group_minutes,
           max(minutes) >= 60 OR sum(minutes) >= 120 AS reached
    FROM (SELECT group_id, play_date, game_id, count(DISTINCT clock_minute) AS minutes FROM played GROUP BY ALL)
    GROUP BY ALL
)
SELECT group_id, play_date, count(*) AS active_accounts, max(group_minutes) AS group_minutes,
       bool_or(together.reached) AND NOT bool_or(alone.reached) AS evades_limit
FROM together
JOIN alone USING (group_id, play_date)
GROUP BY group_id, play_date
